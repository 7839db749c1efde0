SELECT report,
       (SELECT count(*) FROM invoice_csv) AS input_records,
       CAST((SELECT count(*) FROM invoice_csv) - coalesce(sum(line_count), 0) AS BIGINT)
           AS filtered_rows,
       count(key) AS output_records
FROM (VALUES ('sales'), ('products'), ('customers')) AS reports(report)
LEFT JOIN csv_totals USING (report)
GROUP BY report
