-- uses: bronze_sales, latest_sales, store_products, product_categories
SELECT c.store_id, c.category_id, c.revenue, s.store_revenue,
       CASE WHEN s.store_revenue <> 0 THEN c.revenue / s.store_revenue END AS share
FROM (SELECT p.store_id, k.category_id, sum(p.revenue) AS revenue
      FROM store_products p LEFT JOIN product_categories k ON p.product_id = k.product_id
      GROUP BY p.store_id, k.category_id) c
JOIN (SELECT store_id, sum(revenue) AS store_revenue FROM store_products GROUP BY store_id) s
  ON c.store_id = s.store_id
