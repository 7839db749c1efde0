SELECT report, period_start,
       row_number() OVER (PARTITION BY report, period_start ORDER BY total DESC, key) AS position,
       key, total
FROM saved_totals
