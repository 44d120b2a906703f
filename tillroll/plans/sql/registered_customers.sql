-- uses: bronze_sales, latest_sales, bronze_customers, customer_products, product_categories, category_affinity, store_loyalty
WITH register AS (
  SELECT * FROM bronze_customers QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY customer_type NULLS LAST, customer_sex NULLS LAST, birth_date NULLS LAST, customer_name NULLS LAST) = 1),
bought AS (
  SELECT customer_id, min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
         sum(net_price * quantity_kg) AS revenue
  FROM latest_sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
favourite AS (
  SELECT customer_id, category_id FROM category_affinity WHERE category_id IS NOT NULL GROUP BY customer_id, category_id
  QUALIFY row_number() OVER (PARTITION BY customer_id
    ORDER BY sum(line_count) DESC, round(sum(total_kg), 6) DESC NULLS LAST, category_id) = 1)
SELECT r.customer_id, customer_type, customer_name, customer_sex, birth_date, first_purchase, last_purchase,
       coalesce(l.receipts, 0) AS receipts, revenue, main_store, category_id AS favourite_category
FROM register r LEFT JOIN bought USING (customer_id) LEFT JOIN store_loyalty l USING (customer_id)
LEFT JOIN favourite USING (customer_id)
