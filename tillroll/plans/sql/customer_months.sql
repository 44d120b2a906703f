-- uses: bronze_sales, latest_sales
SELECT store_id, customer_id, month, min(month) OVER (PARTITION BY store_id, customer_id) AS first_month
FROM (SELECT DISTINCT store_id, customer_id, date_trunc('month', purchase_date)::DATE AS month
      FROM latest_sales WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL)
