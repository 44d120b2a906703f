-- uses: bronze_sales, latest_sales, store_daily_sales
SELECT store_id, purchase_date, revenue, mean, std, (revenue - mean) / std AS z FROM (
  SELECT store_id, purchase_date, revenue,
         count(revenue) OVER w AS n, avg(revenue) OVER w AS mean, stddev_pop(revenue) OVER w AS std
  FROM (SELECT *, (purchase_date - DATE '1970-01-01') AS day FROM store_daily_sales WHERE revenue IS NOT NULL)
  WINDOW w AS (PARTITION BY store_id ORDER BY day RANGE BETWEEN 28 PRECEDING AND 1 PRECEDING)
) WHERE n >= 20 AND std > 0 AND abs((revenue - mean) / std) >= 3
