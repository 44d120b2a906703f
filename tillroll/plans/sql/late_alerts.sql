-- uses: bronze_sales
SELECT store_id, sale_id, product_id, purchase_date, processing_date,
       (processing_date - purchase_date)::INTEGER AS lag_days
FROM bronze_sales
WHERE purchase_date IS NOT NULL AND processing_date IS NOT NULL AND processing_date - purchase_date > 3
