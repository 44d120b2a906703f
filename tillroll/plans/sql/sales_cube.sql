-- uses: bronze_sales, latest_sales, product_categories, category_paths, product_departments
WITH paired AS (
  SELECT l.store_id, d.department_id, year(l.purchase_date)::INTEGER AS year, l.net_price * l.quantity_kg AS v
  FROM latest_sales l LEFT JOIN product_departments d ON l.product_id = d.product_id
  WHERE l.purchase_date IS NOT NULL
), plain AS (
  SELECT store_id, year(purchase_date)::INTEGER AS year, net_price * quantity_kg AS v
  FROM latest_sales WHERE purchase_date IS NOT NULL
)
SELECT 'store_department_year' AS level, store_id, department_id, year, count(*) AS lines, sum(v) AS revenue
FROM paired GROUP BY store_id, department_id, year
UNION ALL
SELECT 'department_year', NULL, department_id, year, count(*), sum(v) FROM paired GROUP BY department_id, year
UNION ALL
SELECT 'store_year', store_id, NULL, year, count(*), sum(v) FROM plain GROUP BY store_id, year
UNION ALL
SELECT 'year', NULL, NULL, year, count(*), sum(v) FROM plain GROUP BY year
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), sum(v) FROM plain
