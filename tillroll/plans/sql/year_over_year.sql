-- uses: bronze_sales, latest_sales, store_daily_sales
WITH monthly AS (
  SELECT store_id, date_trunc('month', purchase_date)::DATE AS month,
         sum(revenue) AS revenue, sum(receipts)::BIGINT AS receipts
  FROM store_daily_sales GROUP BY ALL)
SELECT t.store_id, t.month, t.revenue, t.receipts, l.revenue AS revenue_ly, l.receipts AS receipts_ly,
       CASE WHEN l.revenue <> 0 THEN t.revenue / l.revenue - 1 END AS growth
FROM monthly t LEFT JOIN monthly l
  ON t.store_id = l.store_id AND l.month = (t.month - INTERVAL 1 YEAR)::DATE
WHERE year(t.month) = 2024
