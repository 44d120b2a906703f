-- uses: bronze_sales
SELECT store_id, date_trunc('month', processing_date)::DATE AS processing_month, count(*) AS lines,
       count(*) FILTER (WHERE processing_date - purchase_date > 3) AS late_lines,
       max(processing_date - purchase_date)::INTEGER AS max_lag_days,
       count(*) FILTER (WHERE processing_date - purchase_date > 3) / count(*) AS late_share
FROM bronze_sales WHERE purchase_date IS NOT NULL AND processing_date IS NOT NULL
GROUP BY ALL
