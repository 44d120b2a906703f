-- uses: latest_sales
SELECT store_id, product_id,
       count(*)::BIGINT AS line_count,
       count(DISTINCT customer_id)::BIGINT AS distinct_customers,
       sum(quantity_kg) AS total_kg,
       sum(net_price * quantity_kg) AS revenue
FROM latest_sales
GROUP BY store_id, product_id
