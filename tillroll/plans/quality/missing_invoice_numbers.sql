WITH numbered AS (
    SELECT CAST(ltrim(invoice_no, 'C') AS BIGINT) AS number, received_at
    FROM invoice_lines
    WHERE regexp_full_match(invoice_no, 'C?[0-9]{1,18}')
)
SELECT min(number) AS first_number,
       max(number) AS last_number,
       lead(min(number)) OVER (ORDER BY min(number)) - max(number) - 1 AS missing_after,
       count(*) AS line_count,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM (SELECT *, number - dense_rank() OVER (ORDER BY number) AS run FROM numbered)
GROUP BY run
