-- uses: bronze_sales, latest_sales
SELECT store_id,
  sum(v) FILTER (WHERE y = 2023 AND q = 1) AS q2023_1, sum(v) FILTER (WHERE y = 2023 AND q = 2) AS q2023_2,
  sum(v) FILTER (WHERE y = 2023 AND q = 3) AS q2023_3, sum(v) FILTER (WHERE y = 2023 AND q = 4) AS q2023_4,
  sum(v) FILTER (WHERE y = 2024 AND q = 1) AS q2024_1, sum(v) FILTER (WHERE y = 2024 AND q = 2) AS q2024_2,
  sum(v) FILTER (WHERE y = 2024 AND q = 3) AS q2024_3, sum(v) FILTER (WHERE y = 2024 AND q = 4) AS q2024_4
FROM (SELECT store_id, year(purchase_date) AS y, quarter(purchase_date) AS q, net_price * quantity_kg AS v
      FROM latest_sales WHERE purchase_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31')
GROUP BY store_id
