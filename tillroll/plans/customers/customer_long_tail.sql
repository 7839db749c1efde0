SELECT decile, count(*) AS customer_count, CAST(sum(lines) AS BIGINT) AS line_count,
       min(lines) AS min_lines, max(lines) AS max_lines,
       line_count / sum(line_count) OVER () AS line_share,
       sum(line_count) OVER (ORDER BY decile) / sum(line_count) OVER () AS cumulative_share
FROM (
    SELECT count(*) AS lines,
           CAST(1 + 10 * (row_number() OVER (ORDER BY lines DESC, customer_id) - 1)
                    // count(*) OVER () AS INTEGER) AS decile
    FROM invoice_lines
    WHERE customer_id <> ''
    GROUP BY customer_id
)
GROUP BY decile
