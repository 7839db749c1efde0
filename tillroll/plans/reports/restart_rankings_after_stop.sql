SELECT report, row_number() OVER (PARTITION BY report ORDER BY total DESC, label) AS position,
       label, total
FROM (SELECT *, replace(trimmed_key, chr(9), ' ') AS label FROM csv_totals)
WHERE report <> 'sales' AND label <> ''
