-- uses: bronze_sales, latest_sales
WITH per_store AS (
  SELECT customer_id, store_id, count(DISTINCT sale_id) AS receipts
  FROM latest_sales WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id, count(*) AS stores, sum(receipts)::BIGINT AS receipts,
       arg_min(store_id, (-receipts, store_id)) AS main_store,
       CASE WHEN sum(receipts) <> 0 THEN max(receipts) / sum(receipts) END AS main_share
FROM per_store GROUP BY customer_id
