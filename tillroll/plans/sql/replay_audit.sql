-- uses: bronze_sales
SELECT store_id, sale_id, product_id, count(*) AS versions,
       count(*) - count(DISTINCT (store_id, customer_id, customer_type, customer_sex, sale_id, product_id,
             gross_price, discount, net_price, quantity_kg, purchase_date, processing_date)) AS exact_copies,
       count(DISTINCT processing_date) AS processing_dates, count(DISTINCT purchase_date) AS purchase_dates,
       min(processing_date) AS first_processing, max(processing_date) AS last_processing
FROM bronze_sales GROUP BY store_id, sale_id, product_id HAVING count(*) > 1
