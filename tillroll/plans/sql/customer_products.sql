-- uses: latest_sales
SELECT store_id, customer_id, product_id,
       count(*)::BIGINT AS line_count, sum(quantity_kg) AS total_kg
FROM latest_sales
WHERE customer_id IS NOT NULL
GROUP BY store_id, customer_id, product_id
