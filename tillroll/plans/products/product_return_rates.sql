SELECT description,
       CAST(coalesce(sum(units) FILTER (units > 0), 0) AS BIGINT) AS units_sold,
       CAST(-coalesce(sum(units) FILTER (units < 0), 0) AS BIGINT) AS units_returned,
       units_sold - units_returned AS net_units,
       units_returned / nullif(units_sold, 0) AS return_rate,
       rank() OVER (ORDER BY units_sold DESC) AS gross_rank,
       rank() OVER (ORDER BY net_units DESC) AS net_rank
FROM invoice_lines
WHERE description <> '' AND units <> 0
GROUP BY description
