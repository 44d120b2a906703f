-- uses: bronze_sales, latest_sales, store_products
WITH stores AS (SELECT DISTINCT store_id FROM store_products),
common AS (
  SELECT product_id, count(*) AS selling_stores, median(revenue) AS typical_revenue
  FROM store_products WHERE product_id IS NOT NULL GROUP BY product_id
  HAVING count(*) > 0.5 * (SELECT count(*) FROM stores)),
names AS (SELECT product_id, min(product_name) AS product_name FROM product_feed GROUP BY product_id)
SELECT s.store_id, c.product_id, c.selling_stores, c.typical_revenue, n.product_name
FROM common c JOIN names n ON n.product_id = c.product_id CROSS JOIN stores s
WHERE NOT EXISTS (SELECT 1 FROM store_products p WHERE p.product_id = c.product_id AND p.store_id = s.store_id)
