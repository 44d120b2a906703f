-- uses: bronze_sales, latest_sales, customer_months
SELECT r.store_id, r.month, coalesce(b.new_customers, 0) AS new_customers,
       coalesce(b.returning_customers, 0) AS returning_customers, r.anonymous_receipts, r.receipts
FROM (SELECT store_id, date_trunc('month', purchase_date)::DATE AS month,
             count(DISTINCT CASE WHEN customer_id IS NULL THEN sale_id END) AS anonymous_receipts,
             count(DISTINCT sale_id) AS receipts
      FROM latest_sales WHERE purchase_date IS NOT NULL GROUP BY ALL) r
LEFT JOIN (SELECT store_id, month,
                  count(*) FILTER (WHERE month = first_month) AS new_customers,
                  count(*) FILTER (WHERE month > first_month) AS returning_customers
           FROM customer_months GROUP BY ALL) b
  ON r.store_id = b.store_id AND r.month = b.month
