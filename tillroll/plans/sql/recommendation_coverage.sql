-- uses: bronze_sales, latest_sales, customer_products, store_products, product_categories, category_affinity, top_categories, bestsellers, candidate_products, recommendations
SELECT c.store_id, c.customers, coalesce(l.with_list, 0) AS with_list, coalesce(l.items, 0) AS items,
       coalesce(l.full_lists, 0) AS full_lists,
       CASE WHEN coalesce(l.with_list, 0) <> 0 THEN l.items / l.with_list END AS avg_length
FROM (SELECT store_id, count(DISTINCT customer_id) AS customers FROM customer_products GROUP BY store_id) c
LEFT JOIN (SELECT store_id, count(*) AS with_list, sum(len(recommended))::BIGINT AS items,
                  count(*) FILTER (WHERE len(recommended) = 5) AS full_lists
           FROM recommendations GROUP BY store_id) l ON c.store_id = l.store_id
