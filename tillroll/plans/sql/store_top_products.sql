-- uses: bronze_sales, latest_sales, store_products
SELECT r.store_id, r.product_rank, r.product_id, n.product_name, r.line_count, r.revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id
           ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST)::INTEGER AS product_rank
  FROM store_products
) r LEFT JOIN (SELECT product_id, min(product_name) AS product_name FROM product_feed GROUP BY product_id) n
  ON r.product_id = n.product_id
WHERE r.product_rank <= 10
