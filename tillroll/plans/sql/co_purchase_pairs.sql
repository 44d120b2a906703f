-- uses: bronze_sales, latest_sales
WITH items AS (
  SELECT DISTINCT store_id, sale_id, product_id FROM latest_sales
  WHERE sale_id IS NOT NULL AND product_id IS NOT NULL),
singles AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT store_id, sale_id FROM latest_sales WHERE sale_id IS NOT NULL))
SELECT p.product_a, p.product_b, p.receipts, p.receipts / (SELECT n FROM total) AS support,
       a.n AS receipts_a, b.n AS receipts_b
FROM (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS receipts
      FROM items x JOIN items y ON x.store_id = y.store_id AND x.sale_id = y.sale_id
      WHERE x.product_id < y.product_id GROUP BY ALL HAVING count(*) >= 10) p
JOIN singles a ON a.product_id = p.product_a
JOIN singles b ON b.product_id = p.product_b
