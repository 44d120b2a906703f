WITH customers AS (
  SELECT customer_id::VARCHAR AS customer_id, customer_type, customer_name, customer_sex,
         (birth_date AT TIME ZONE 'UTC')::DATE AS birth_date FROM customer_feed),
products AS (
  SELECT product_id, category_id,
         CASE WHEN regexp_full_match(category_ids, '\[.*\]')
              THEN regexp_replace(category_ids, '[\s''"]', '', 'g') END AS category_ids,
         product_name, unit, barcode
  FROM product_feed)
SELECT 'customer' AS source, customer_id AS id, count(*) AS rows,
       count(DISTINCT (customer_id, customer_type, customer_name, customer_sex, birth_date)) AS distinct_rows,
       list_filter([
         CASE WHEN count(DISTINCT (birth_date,)) > 1 THEN 'birth_date' END,
         CASE WHEN count(DISTINCT (customer_name,)) > 1 THEN 'customer_name' END,
         CASE WHEN count(DISTINCT (customer_sex,)) > 1 THEN 'customer_sex' END,
         CASE WHEN count(DISTINCT (customer_type,)) > 1 THEN 'customer_type' END], lambda x: x IS NOT NULL) AS differing
FROM customers GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'product', product_id, count(*),
       count(DISTINCT (product_id, category_id, category_ids, product_name, unit, barcode)),
       list_filter([
         CASE WHEN count(DISTINCT (barcode,)) > 1 THEN 'barcode' END,
         CASE WHEN count(DISTINCT (category_id,)) > 1 THEN 'category_id' END,
         CASE WHEN count(DISTINCT (category_ids,)) > 1 THEN 'category_ids' END,
         CASE WHEN count(DISTINCT (product_name,)) > 1 THEN 'product_name' END,
         CASE WHEN count(DISTINCT (unit,)) > 1 THEN 'unit' END], lambda x: x IS NOT NULL)
FROM products GROUP BY product_id HAVING count(*) > 1
