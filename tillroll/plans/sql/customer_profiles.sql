SELECT customer_id,
  CASE WHEN upper(trim(customer_type)) IN ('PF', 'PJ') THEN upper(trim(customer_type)) ELSE 'unknown' END AS ctype,
  CASE WHEN upper(trim(customer_sex)) IN ('M', 'F') THEN upper(trim(customer_sex)) ELSE 'unknown' END AS sex,
  CASE WHEN birth_date IS NULL OR age < 0 OR age > 110 THEN 'unknown'
       WHEN age <= 24 THEN '0-24' WHEN age <= 39 THEN '25-39' WHEN age <= 59 THEN '40-59' ELSE '60+' END AS age_band
FROM (
  SELECT *, 2025 - year(birth_date)
         - CASE WHEN month(birth_date) > 1 OR (month(birth_date) = 1 AND day(birth_date) > 1)
                THEN 1 ELSE 0 END AS age FROM (
    SELECT customer_id::VARCHAR AS customer_id, customer_type, customer_sex,
           (birth_date AT TIME ZONE 'UTC')::DATE AS birth_date,
           row_number() OVER (PARTITION BY customer_id
             ORDER BY customer_type ASC NULLS LAST, customer_sex ASC NULLS LAST,
                      (birth_date AT TIME ZONE 'UTC')::DATE ASC NULLS LAST) AS rn
    FROM customer_feed) WHERE rn = 1)
