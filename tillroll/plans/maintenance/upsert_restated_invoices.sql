SELECT * EXCLUDE (received_at), 0 AS revision
FROM invoice_lines ANTI JOIN restated_lines USING (invoice_no)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at, voided) FROM applying_lines
