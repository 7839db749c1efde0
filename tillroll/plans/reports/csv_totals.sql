-- The three reports' totals per exact key, with the lines that each total counts.
SELECT *, regexp_replace(key, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed_key
FROM (
    SELECT 'sales' AS report, country AS key, count(*) AS line_count,
           round(sum(quantity * unit_price), 4) AS revenue, CAST(NULL AS BIGINT) AS total
    FROM csv_lines
    WHERE is_record AND country <> '' AND quantity IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY country
    UNION ALL
    SELECT 'products', description, count(*), NULL, CAST(sum(units) AS BIGINT)
    FROM csv_lines
    WHERE is_record AND description <> '' AND units > 0
    GROUP BY description
    UNION ALL
    SELECT 'customers', customer_id, count(*), NULL, count(*)
    FROM csv_lines
    WHERE is_record AND customer_id <> ''
    GROUP BY customer_id
)
