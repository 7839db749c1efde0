WITH spellings AS (
    SELECT column_name, spelling, count(*) AS line_count,
           trim(regexp_replace(upper(nfc_normalize(replace(spelling, '"', ''))),
                               '[\x00-\x20\xA0]+', ' ', 'g'), ' ') AS evened
    FROM invoice_lines UNPIVOT (spelling FOR column_name IN (country, description, customer_id))
    GROUP BY column_name, spelling
), forms AS (
    SELECT *, CASE WHEN column_name = 'customer_id' THEN regexp_replace(evened, '\.0$', '')
                   ELSE evened END AS form
    FROM spellings
)
SELECT column_name, spelling, line_count,
       first(spelling) OVER (PARTITION BY column_name, form ORDER BY line_count DESC, spelling)
           AS preferred
FROM forms
WHERE form <> ''
QUALIFY count(*) OVER (PARTITION BY column_name, form) > 1
