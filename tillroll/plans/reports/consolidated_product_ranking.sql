WITH spellings AS (
    SELECT description AS spelling, sum(units) AS units,
           trim(regexp_replace(upper(nfc_normalize(replace(description, '"', ''))),
                               '[\x00-\x20\xA0]+', ' ', 'g'), ' ') AS form
    FROM invoice_lines
    WHERE units > 0
    GROUP BY description
)
SELECT row_number() OVER (ORDER BY units_sold DESC, description) AS position, *
FROM (
    SELECT first(spelling ORDER BY units DESC, spelling) AS description,
           CAST(sum(units) AS BIGINT) AS units_sold,
           count(*) AS spelling_count,
           CAST(sum(units) - max(units) AS BIGINT) AS scattered_units
    FROM spellings
    WHERE form <> ''
    GROUP BY form
)
