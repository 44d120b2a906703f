-- uses: bronze_sales, latest_sales
WITH catalogue AS (SELECT DISTINCT product_id FROM product_feed)
SELECT m.product_id, m.lines, m.stores, m.revenue,
       EXISTS (SELECT 1 FROM catalogue c WHERE c.product_id = regexp_replace(m.product_id, '^0+', '')) AS trimmed_match
FROM (SELECT product_id, count(*) AS lines, count(DISTINCT store_id) AS stores,
             sum(net_price * quantity_kg) AS revenue
      FROM latest_sales l WHERE product_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM catalogue c WHERE c.product_id = l.product_id)
      GROUP BY product_id) m
