-- uses: product_categories, category_paths
SELECT DISTINCT c.product_id, p.root_id AS department_id
FROM product_categories c LEFT JOIN category_paths p ON c.category_id = p.category_id
