-- Holds for months that are smaller than one target file.
SELECT coalesce(strftime(sold_at, '%Y-%m'), 'none') AS invoice_month,
       count(*) AS line_count,
       count(DISTINCT CAST(make_timestamp(epoch_us(received_at)) AS DATE)) AS arrival_days,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS net_units,
       arrival_days AS files_before,
       CAST(1 AS BIGINT) AS files_after
FROM sale_lines
GROUP BY invoice_month
