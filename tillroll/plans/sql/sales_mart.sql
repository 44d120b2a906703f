-- uses: bronze_sales, latest_sales, bronze_customers, category_paths
WITH catalogue AS (
  SELECT product_id, category_id, product_name, unit FROM product_feed QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY category_id NULLS LAST, product_name NULLS LAST, unit NULLS LAST) = 1),
register AS (
  SELECT * FROM bronze_customers QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY customer_type NULLS LAST, customer_sex NULLS LAST, birth_date NULLS LAST) = 1),
departments AS (SELECT category_id::VARCHAR AS department_id, min(category_name) AS department_name FROM category_feed GROUP BY 1)
SELECT s.store_id, s.sale_id, s.product_id, s.customer_id, s.purchase_date, s.quantity_kg, s.net_price,
       s.net_price * s.quantity_kg AS revenue, c.product_name, c.unit, c.category_id, p.root_id AS department_id,
       d.department_name, r.customer_type, r.customer_sex, r.birth_date
FROM latest_sales s LEFT JOIN catalogue c ON s.product_id = c.product_id
LEFT JOIN category_paths p ON c.category_id = p.category_id LEFT JOIN departments d ON p.root_id = d.department_id
LEFT JOIN register r ON s.customer_id = r.customer_id
