WITH new_totals AS (
    SELECT 'products' AS report, description AS key, units AS added
    FROM invoice_lines
    WHERE units > 0
    UNION ALL
    SELECT 'customers', customer_id, 1 FROM invoice_lines
), entries AS (
    SELECT report, key, total AS saved, 0 AS added
    FROM saved_totals
    WHERE report IN ('products', 'customers')
    UNION ALL
    SELECT report, regexp_replace(key, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 0, added
    FROM new_totals
)
SELECT report, key,
       TRY_CAST(sum(saved) AS BIGINT) AS saved_total,
       CAST(sum(added) AS BIGINT) AS added_total,
       TRY_CAST(sum(saved) + sum(added) AS BIGINT) AS total
FROM entries
WHERE key <> ''
GROUP BY report, key
