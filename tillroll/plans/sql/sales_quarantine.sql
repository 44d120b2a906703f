-- uses: bronze_sales
SELECT *, list_filter([
  CASE WHEN sale_id IS NULL THEN 'missing_sale_id' END,
  CASE WHEN product_id IS NULL THEN 'missing_product_id' END,
  CASE WHEN purchase_date IS NULL THEN 'bad_purchase_date' END,
  CASE WHEN processing_date IS NULL THEN 'bad_processing_date' END,
  CASE WHEN gross_price IS NULL OR discount IS NULL OR net_price IS NULL OR quantity_kg IS NULL THEN 'missing_number' END,
  CASE WHEN quantity_kg < 0 THEN 'negative_quantity' END,
  CASE WHEN abs(gross_price - discount - net_price) > 0.005 THEN 'price_mismatch' END,
  CASE WHEN processing_date < purchase_date THEN 'processed_before_purchase' END
], lambda x: x IS NOT NULL) AS reasons
FROM bronze_sales
