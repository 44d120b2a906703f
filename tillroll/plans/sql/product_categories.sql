SELECT DISTINCT product_id, category_id FROM product_feed
