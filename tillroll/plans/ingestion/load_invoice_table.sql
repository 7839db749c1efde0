SELECT CASE WHEN is_record THEN 'loaded' ELSE 'quarantined' END AS outcome,
       coalesce(CASE WHEN is_record THEN strftime(sold_at, '%Y-%m') END, 'none') AS invoice_month,
       count(*) AS line_count,
       count(DISTINCT file_id) AS file_count,
       CAST(coalesce(sum(units) FILTER (is_record), 0) AS BIGINT) AS net_units
FROM csv_lines
WHERE NOT is_header
GROUP BY outcome, invoice_month
