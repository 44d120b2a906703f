-- uses: category_affinity
SELECT store_id, customer_id, category_id, category_rank FROM (
  SELECT *, row_number() OVER (
    PARTITION BY store_id, customer_id
    ORDER BY line_count DESC NULLS LAST, total_kg DESC NULLS LAST,
             category_id ASC NULLS LAST)::INTEGER AS category_rank
  FROM category_affinity
) WHERE category_rank <= 5
