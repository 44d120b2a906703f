SELECT store_id, count(*) AS lines,
       count(*) FILTER (WHERE gross_price IS NULL OR discount IS NULL OR net_price IS NULL) AS missing_price,
       count(*) FILTER (WHERE abs(gross_price - discount - net_price) > 0.005) AS mismatched,
       count(*) FILTER (WHERE discount > gross_price) AS over_discount,
       count(*) FILTER (WHERE quantity_kg < 0) AS negative_quantity,
       count(*) FILTER (WHERE abs(gross_price - discount - net_price) > 0.005) / count(*) AS mismatch_share
FROM sale_feed GROUP BY store_id
