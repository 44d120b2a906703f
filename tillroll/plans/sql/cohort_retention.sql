-- uses: bronze_sales, latest_sales, customer_months
SELECT a.store_id, a.cohort_month, a.month_offset, s.cohort_size, a.active,
       a.active / s.cohort_size AS retention
FROM (SELECT store_id, first_month AS cohort_month,
             ((year(month) - year(first_month)) * 12 + month(month) - month(first_month))::INTEGER AS month_offset,
             count(*) AS active
      FROM customer_months GROUP BY ALL) a
JOIN (SELECT store_id, first_month AS cohort_month, count(DISTINCT customer_id) AS cohort_size
      FROM customer_months GROUP BY ALL) s
  ON a.store_id = s.store_id AND a.cohort_month = s.cohort_month
