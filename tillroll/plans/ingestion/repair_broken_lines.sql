SELECT file_id, line_no, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
       f[4] AS quantity_text, f[5] AS invoice_date, f[6] AS price_text, f[7] AS customer_id,
       f[8] AS country
FROM (
    SELECT file_id, line_no, string_split(line_text, ',') AS pieces,
           list_transform(pieces[1:2] || [array_to_string(pieces[3:-6], ',')] || pieces[-5:],
               lambda piece: regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
    FROM csv_lines
    WHERE NOT is_header AND sold_at IS NULL
)
WHERE len(pieces) >= 8
  AND regexp_full_match(f[5], '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
  AND try_strptime(f[5], '%m/%d/%Y %H:%M') IS NOT NULL
