-- uses: bronze_sales, latest_sales, customer_profiles
SELECT l.store_id, coalesce(p.ctype, 'unknown') AS ctype, coalesce(p.sex, 'unknown') AS sex,
       coalesce(p.age_band, 'unknown') AS age_band,
       count(DISTINCT l.customer_id) AS customers, count(*) AS lines,
       sum(l.net_price * l.quantity_kg) AS revenue
FROM latest_sales l LEFT JOIN customer_profiles p ON l.customer_id = p.customer_id
WHERE l.customer_id IS NOT NULL
GROUP BY ALL
