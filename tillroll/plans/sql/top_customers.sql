-- uses: bronze_sales, latest_sales
SELECT store_id, customer_rank, customer_id, revenue, lines FROM (
  SELECT *, row_number() OVER (PARTITION BY store_id
           ORDER BY revenue DESC NULLS LAST, customer_id ASC NULLS LAST)::INTEGER AS customer_rank
  FROM (SELECT store_id, customer_id, sum(net_price * quantity_kg) AS revenue, count(*) AS lines
        FROM latest_sales WHERE customer_id IS NOT NULL GROUP BY store_id, customer_id)
) WHERE customer_rank <= 10
