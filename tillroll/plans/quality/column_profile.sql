WITH texts AS (
    SELECT column_name, value, regexp_full_match(value, '[\x00-\x20]*') AS blank,
           regexp_full_match(value, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
               AND try_strptime(value, '%m/%d/%Y %H:%M') IS NOT NULL AS valid_date
    FROM invoice_lines UNPIVOT INCLUDE NULLS (value FOR column_name IN
        (invoice_no, stock_code, description, invoice_date, customer_id, country))
), numbers AS (
    SELECT column_name, value
    FROM (SELECT quantity, CAST(units AS DOUBLE) AS units, unit_price FROM invoice_lines)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (quantity, units, unit_price))
), counts AS (
    SELECT column_name, count(*) - count(value) AS null_count,
           count(*) FILTER (blank) AS blank_count,
           count(*) FILTER (column_name = 'invoice_date' AND NOT blank AND NOT valid_date)
               AS invalid_count,
           count(DISTINCT value) AS distinct_count
    FROM texts
    GROUP BY column_name
    UNION ALL
    SELECT column_name, count(*) - count(value), 0, count(*) FILTER (NOT isfinite(value)),
           count(DISTINCT value)
    FROM numbers
    GROUP BY column_name
)
SELECT column_name, (SELECT count(*) FROM invoice_lines) AS row_count,
       coalesce(null_count, 0) AS null_count, coalesce(blank_count, 0) AS blank_count,
       coalesce(invalid_count, 0) AS invalid_count, coalesce(distinct_count, 0) AS distinct_count
FROM unnest(['invoice_no', 'stock_code', 'description', 'quantity', 'units', 'invoice_date',
             'unit_price', 'customer_id', 'country']) AS names(column_name)
LEFT JOIN counts USING (column_name)
