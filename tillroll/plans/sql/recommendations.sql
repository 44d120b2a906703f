-- uses: candidate_products
SELECT store_id, customer_id,
       list(product_id ORDER BY pos, category_rank, product_id)[1:5] AS recommended
FROM candidate_products
GROUP BY store_id, customer_id
