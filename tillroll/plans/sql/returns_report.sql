-- uses: bronze_sales, latest_sales
SELECT r.store_id, r.product_id, r.return_lines, r.returned_kg, r.returned_value,
       r.return_lines / r.lines AS return_rate, n.product_name
FROM (SELECT store_id, product_id,
             count(*) FILTER (WHERE quantity_kg < 0) AS return_lines,
             sum(-quantity_kg) FILTER (WHERE quantity_kg < 0) AS returned_kg,
             sum(-(net_price * quantity_kg)) FILTER (WHERE quantity_kg < 0) AS returned_value,
             count(*) AS lines
      FROM latest_sales GROUP BY ALL) r
LEFT JOIN (SELECT product_id, min(product_name) AS product_name FROM product_feed GROUP BY product_id) n
  ON r.product_id = n.product_id
WHERE r.return_lines > 0
