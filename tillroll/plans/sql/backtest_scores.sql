-- uses: bronze_sales, latest_sales
WITH future AS (
  SELECT DISTINCT store_id, customer_id, product_id FROM latest_sales
  WHERE customer_id IS NOT NULL AND purchase_date >= DATE '2024-10-01'),
items AS (SELECT store_id, customer_id, unnest(recommended) AS product_id FROM history_lists),
per_customer AS (
  SELECT i.store_id, i.customer_id, count(*) AS items, count(f.product_id) AS hits
  FROM items i LEFT JOIN future f
    ON i.store_id = f.store_id AND i.customer_id = f.customer_id AND i.product_id = f.product_id
  GROUP BY ALL)
SELECT store_id, count(*) AS customers, sum(items)::BIGINT AS items, sum(hits)::BIGINT AS hits,
       count(*) FILTER (WHERE hits > 0) AS hit_customers,
       CASE WHEN sum(items) <> 0 THEN sum(hits) / sum(items) END AS precision,
       count(*) FILTER (WHERE hits > 0) / count(*) AS hit_rate
FROM per_customer GROUP BY store_id
