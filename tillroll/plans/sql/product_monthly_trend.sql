-- uses: bronze_sales, latest_sales
WITH monthly AS (
  SELECT product_id, date_trunc('month', purchase_date)::DATE AS month, count(*) AS lines,
         sum(net_price * quantity_kg) AS revenue
  FROM latest_sales WHERE product_id IS NOT NULL AND purchase_date IS NOT NULL GROUP BY ALL)
SELECT m.product_id, m.month, m.lines, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN m.revenue / p.revenue - 1 END AS mom_growth,
       CASE WHEN y.revenue <> 0 THEN m.revenue / y.revenue - 1 END AS yoy_growth
FROM monthly m
LEFT JOIN monthly p ON p.product_id = m.product_id AND p.month = (m.month - INTERVAL 1 MONTH)::DATE
LEFT JOIN monthly y ON y.product_id = m.product_id AND y.month = (m.month - INTERVAL 1 YEAR)::DATE
