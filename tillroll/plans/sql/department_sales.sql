-- uses: bronze_sales, latest_sales, product_categories, category_paths, product_departments
SELECT l.store_id, d.department_id, date_trunc('month', l.purchase_date)::DATE AS month,
       count(*) AS lines, sum(l.quantity_kg) AS kg, sum(l.net_price * l.quantity_kg) AS revenue
FROM latest_sales l LEFT JOIN product_departments d ON l.product_id = d.product_id
WHERE l.purchase_date IS NOT NULL
GROUP BY ALL
