-- uses: bronze_sales, latest_sales
SELECT store_id, month, lines, discounted_lines, discount_value, gross_value,
       CASE WHEN gross_value <> 0 THEN discount_value / gross_value END AS discount_rate
FROM (SELECT store_id, date_trunc('month', purchase_date)::DATE AS month, count(*) AS lines,
             count(*) FILTER (WHERE discount > 0) AS discounted_lines,
             sum(discount * quantity_kg) AS discount_value, sum(gross_price * quantity_kg) AS gross_value
      FROM latest_sales WHERE purchase_date IS NOT NULL GROUP BY ALL)
