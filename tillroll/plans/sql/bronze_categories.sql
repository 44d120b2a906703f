SELECT category_id::VARCHAR AS category_id, category_name,
       CASE WHEN isfinite(parent_category_id) THEN trunc(parent_category_id)::BIGINT::VARCHAR END AS parent_category_id
FROM category_feed
