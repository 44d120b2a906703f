-- uses: bronze_sales, latest_sales, product_categories, category_paths, product_departments
WITH pairs AS (
  SELECT DISTINCT l.store_id, d.department_id, l.sale_id
  FROM latest_sales l LEFT JOIN product_departments d ON l.product_id = d.product_id WHERE l.sale_id IS NOT NULL),
totals AS (SELECT store_id, count(DISTINCT sale_id) AS n FROM latest_sales GROUP BY store_id)
SELECT p.store_id, p.department_id, count(*) AS receipts, any_value(t.n) AS store_receipts,
       count(*) / any_value(t.n) AS share
FROM pairs p JOIN totals t ON p.store_id IS NOT DISTINCT FROM t.store_id
GROUP BY p.store_id, p.department_id
