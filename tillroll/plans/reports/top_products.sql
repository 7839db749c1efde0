SELECT row_number() OVER (ORDER BY units_sold DESC, label) AS rank, label AS description, units_sold
FROM (
    SELECT regexp_replace(description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label,
           CAST(sum(units) AS BIGINT) AS units_sold
    FROM invoice_lines
    WHERE units > 0
    GROUP BY description
)
WHERE label <> ''
QUALIFY rank <= 5
