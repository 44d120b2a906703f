-- uses: bronze_sales, latest_sales
WITH counted AS (
  SELECT product_id, purchase_date, gross_price, count(*) AS n FROM latest_sales
  WHERE product_id IS NOT NULL AND purchase_date IS NOT NULL AND gross_price > 0 AND isfinite(gross_price) GROUP BY ALL),
days AS (
  SELECT product_id, purchase_date, arg_max(gross_price, (n, gross_price)) AS price FROM counted GROUP BY ALL),
prices AS (
  SELECT c.category_id, d.product_id, date_trunc('month', purchase_date)::DATE AS month, avg(price) AS price
  FROM days d JOIN (SELECT DISTINCT product_id, category_id FROM product_feed WHERE category_id IS NOT NULL) c
    ON c.product_id = d.product_id GROUP BY ALL),
months AS (
  SELECT category_id, month, count(*) AS products, lag(month) OVER w AS before
  FROM prices GROUP BY category_id, month WINDOW w AS (PARTITION BY category_id ORDER BY month)),
links AS (
  SELECT m.category_id, m.month, m.products, count(old.price) AS matched,
         exp(avg(ln(p.price / old.price))) AS link
  FROM months m JOIN prices p ON p.category_id = m.category_id AND p.month = m.month
  LEFT JOIN prices old ON old.category_id = p.category_id AND old.product_id = p.product_id AND old.month = m.before
  GROUP BY ALL),
chains AS (SELECT *, sum((matched = 0)::INT) OVER (PARTITION BY category_id ORDER BY month) AS chain FROM links)
SELECT category_id, month, products, matched, link,
       100 * exp(coalesce(sum(ln(link)) OVER (PARTITION BY category_id, chain ORDER BY month), 0)) AS price_index
FROM chains
