WITH as_read AS (
    SELECT file_id, line_no, country, quantity * unit_price AS amount FROM csv_lines WHERE is_record
), recovered AS (
    SELECT file_id, line_no, country,
           list_transform([quantity_text, price_text], lambda field:
               CASE WHEN regexp_full_match(
                             field, '[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?)')
                    THEN TRY_CAST(rtrim(field, 'dDfF') AS DOUBLE) END) AS numbers
    FROM repair_broken_lines
), corrected AS (
    SELECT * FROM as_read ANTI JOIN recovered USING (file_id, line_no)
    UNION ALL
    SELECT file_id, line_no, country, numbers[1] * numbers[2] FROM recovered
), both_versions AS (
    SELECT *, file_id IN (SELECT file_id FROM redelivered_files) AS resent
    FROM (SELECT *, false AS fixed FROM as_read UNION ALL SELECT *, true FROM corrected)
    WHERE country <> '' AND isfinite(amount)
)
SELECT country, read_revenue, resent_revenue,
       round(corrected_revenue - read_revenue + resent_revenue, 4) AS repaired_revenue,
       corrected_revenue
FROM (
    SELECT country,
           round(coalesce(sum(amount) FILTER (NOT fixed), 0), 4) AS read_revenue,
           round(coalesce(sum(amount) FILTER (NOT fixed AND resent), 0), 4) AS resent_revenue,
           round(coalesce(sum(amount) FILTER (fixed AND NOT resent), 0), 4) AS corrected_revenue
    FROM both_versions
    GROUP BY country
)
