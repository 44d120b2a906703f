-- uses: store_products
SELECT t.product_id, t.line_count, t.total_kg, t.revenue, n.product_name
FROM (
  SELECT product_id, sum(line_count)::BIGINT AS line_count,
         sum(total_kg) AS total_kg, sum(revenue) AS revenue
  FROM store_products GROUP BY product_id
) t
LEFT JOIN (SELECT DISTINCT product_id, product_name FROM product_feed) n
  ON t.product_id = n.product_id
