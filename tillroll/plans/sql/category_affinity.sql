-- uses: customer_products, product_categories
SELECT h.store_id, h.customer_id, c.category_id,
       sum(h.line_count)::BIGINT AS line_count, sum(h.total_kg) AS total_kg
FROM customer_products h JOIN product_categories c ON h.product_id = c.product_id
GROUP BY h.store_id, h.customer_id, c.category_id
