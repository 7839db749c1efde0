SELECT file_id, line_no, CAST(generate_subscripts(raw_fields, 1) AS INTEGER) AS field_no,
       unnest(raw_fields) AS field
FROM csv_lines
WHERE NOT is_header
