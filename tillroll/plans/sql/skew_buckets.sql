-- uses: bronze_sales, latest_sales
WITH sized AS (
  SELECT *, count(*) OVER (PARTITION BY store_id) AS n,
         ('0x' || substr(md5(coalesce(store_id, '') || '|' || coalesce(sale_id, '') || '|' || coalesce(product_id, '')), 1, 8))::UBIGINT
           / 4294967296.0 AS u
  FROM latest_sales)
SELECT store_id, floor(u * n / 1000)::INTEGER AS bucket, count(*) AS rows
FROM sized GROUP BY ALL
