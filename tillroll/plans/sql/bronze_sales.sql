SELECT store_id, customer_id, customer_type, customer_sex, sale_id, product_id,
       gross_price, discount, net_price, quantity_kg,
       CASE WHEN regexp_full_match(purchase_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(purchase_date AS DATE) END AS purchase_date,
       CASE WHEN regexp_full_match(processing_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(processing_date AS DATE) END AS processing_date
FROM sale_feed
