SELECT customer_id::VARCHAR AS customer_id, customer_type, customer_name, customer_sex,
       (birth_date AT TIME ZONE 'UTC')::DATE AS birth_date
FROM customer_feed
