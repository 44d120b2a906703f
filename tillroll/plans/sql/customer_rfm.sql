-- uses: bronze_sales, latest_sales
SELECT store_id, customer_id, min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
       (DATE '2025-01-01' - max(purchase_date))::INTEGER AS recency_days,
       count(DISTINCT sale_id) AS receipts, count(*) AS lines,
       sum(net_price * quantity_kg) AS monetary
FROM latest_sales WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
GROUP BY store_id, customer_id
