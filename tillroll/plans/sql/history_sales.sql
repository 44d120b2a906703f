-- uses: bronze_sales
SELECT store_id, customer_id, customer_type, customer_sex, sale_id, product_id,
       gross_price, discount, net_price, quantity_kg, purchase_date, processing_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY store_id, sale_id, product_id
    ORDER BY processing_date DESC NULLS LAST, purchase_date DESC NULLS LAST,
             quantity_kg DESC NULLS LAST, net_price DESC NULLS LAST,
             gross_price DESC NULLS LAST, discount DESC NULLS LAST,
             customer_id ASC NULLS LAST, customer_type ASC NULLS LAST,
             customer_sex ASC NULLS LAST) AS version_rank
  FROM bronze_sales
) WHERE version_rank = 1 AND purchase_date < DATE '2024-10-01'
