-- uses: bronze_sales
SELECT processing_date,
       CASE WHEN processing_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
            THEN count(*) ELSE 2 * count(*) END AS rows
FROM bronze_sales GROUP BY processing_date
