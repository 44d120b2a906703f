-- uses: bronze_sales, latest_sales
SELECT store_id, sale_id, max(purchase_date) AS purchase_date, max(customer_id) AS customer_id,
       count(*) AS lines, count(DISTINCT product_id) AS products, sum(quantity_kg) AS kg,
       sum(net_price * quantity_kg) AS paid, sum(discount * quantity_kg) AS discount_value
FROM latest_sales GROUP BY store_id, sale_id
