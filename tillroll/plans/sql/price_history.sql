-- uses: bronze_sales, latest_sales
WITH per_price AS (
  SELECT product_id, purchase_date, gross_price, count(*) AS n FROM latest_sales
  WHERE product_id IS NOT NULL AND purchase_date IS NOT NULL AND gross_price IS NOT NULL GROUP BY ALL),
per_day AS (
  SELECT product_id, purchase_date, arg_max(gross_price, (n, gross_price)) AS price, sum(n) AS lines
  FROM per_price GROUP BY ALL),
marked AS (
  SELECT *, CASE WHEN lag(price) OVER (PARTITION BY product_id ORDER BY purchase_date) = price
                 THEN 0 ELSE 1 END AS starts FROM per_day),
periods AS (
  SELECT *, sum(starts) OVER (PARTITION BY product_id ORDER BY purchase_date) AS period FROM marked)
SELECT product_id, min(purchase_date) AS valid_from, max(purchase_date) AS valid_to, any_value(price) AS price,
       count(*) AS days, sum(lines)::BIGINT AS lines
FROM periods GROUP BY product_id, period
