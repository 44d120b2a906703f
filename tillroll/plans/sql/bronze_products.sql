SELECT product_id, category_id,
       CASE WHEN regexp_full_match(category_ids, '\[\s*\]') THEN []::VARCHAR[]
            WHEN regexp_full_match(category_ids, '\[.*\]') THEN list_transform(
                 string_split(regexp_replace(category_ids, '^\[|\]$', '', 'g'), ','),
                 lambda x: regexp_replace(trim(x), '^[''"]|[''"]$', '', 'g'))
       END AS category_ids,
       product_name, unit, barcode
FROM product_feed
