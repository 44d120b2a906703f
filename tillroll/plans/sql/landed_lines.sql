WITH fields AS (
  SELECT string_split(line, ';') AS f FROM sale_csv_lines WHERE line_number > 1
), cleaned AS (
  SELECT list_transform(f, lambda x: nullif(regexp_replace(x, '^"(.*)"$', '\1'), '')) AS f FROM fields
)
SELECT f[1] AS store_id, f[2] AS customer_id, f[3] AS customer_type, f[4] AS customer_sex,
       f[5] AS sale_id, f[6] AS product_id,
       CASE WHEN regexp_full_match(f[7], '-?[0-9]+(\.[0-9]+)?') THEN f[7]::DOUBLE END AS gross_price,
       CASE WHEN regexp_full_match(f[8], '-?[0-9]+(\.[0-9]+)?') THEN f[8]::DOUBLE END AS discount,
       CASE WHEN regexp_full_match(f[9], '-?[0-9]+(\.[0-9]+)?') THEN f[9]::DOUBLE END AS net_price,
       CASE WHEN regexp_full_match(f[10], '-?[0-9]+(\.[0-9]+)?') THEN f[10]::DOUBLE END AS quantity_kg,
       CASE WHEN regexp_full_match(f[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(f[11] AS DATE) END AS purchase_date,
       CASE WHEN regexp_full_match(f[12], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(f[12] AS DATE) END AS processing_date
FROM cleaned
