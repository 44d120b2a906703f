-- uses: bronze_sales, latest_sales
WITH days AS (
  SELECT DISTINCT store_id, customer_id, product_id, purchase_date FROM latest_sales
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchase_date IS NOT NULL
    AND coalesce(quantity_kg, 0) >= 0),
gaps AS (
  SELECT *, purchase_date - lag(purchase_date) OVER (
    PARTITION BY store_id, customer_id, product_id ORDER BY purchase_date) AS gap FROM days)
SELECT store_id, customer_id, product_id, count(*) AS buying_days, max(purchase_date) AS last_purchase,
       median(gap)::DOUBLE AS typical_gap, (max(purchase_date) + ceil(median(gap))::INTEGER)::DATE AS due_date
FROM gaps GROUP BY store_id, customer_id, product_id HAVING count(*) >= 3
