-- uses: bronze_sales, latest_sales, basket_summary
SELECT store_id, bucket, receipts, receipts / sum(receipts) OVER (PARTITION BY store_id) AS share, avg_paid
FROM (SELECT store_id,
             CASE WHEN lines = 1 THEN '1' WHEN lines = 2 THEN '2' WHEN lines <= 5 THEN '3-5'
                  WHEN lines <= 10 THEN '6-10' ELSE '11+' END AS bucket,
             count(*) AS receipts, avg(paid) AS avg_paid
      FROM basket_summary GROUP BY ALL)
