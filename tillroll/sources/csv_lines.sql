-- Every delivered line with its fields read by position. Commas that separate fields are first
-- turned into line feeds, which no line holds.
SELECT file_id, line_no, line_text, raw_fields, fields,
       starts_with(line_text, 'InvoiceNo') AS is_header,
       NOT is_header AND len(fields) >= 8 AS is_record,
       fields[1] AS invoice_no,
       fields[2] AS stock_code,
       regexp_replace(fields[3], '(?s)^"(.*)"$', '\1') AS description,
       numbers[1] AS quantity,
       CASE WHEN regexp_full_match(fields[4], '[+-]?[0-9]+')
            THEN TRY_CAST(fields[4] AS INTEGER) END AS units,
       fields[5] AS invoice_date,
       numbers[2] AS unit_price,
       fields[7] AS customer_id,
       fields[8] AS country,
       CASE WHEN regexp_full_match(fields[5], '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}')
            THEN try_strptime(fields[5], '%m/%d/%Y %H:%M') END AS sold_at
FROM (
    SELECT *,
           string_split(line_text, '"') AS between_quotes,
           array_to_string(list_transform(between_quotes, lambda piece, i:
               CASE WHEN (len(between_quotes) - i) % 2 = 0
                    THEN replace(piece, ',', chr(10)) ELSE piece END), '"') AS marked,
           string_split(rtrim(marked, chr(10)), chr(10)) AS raw_fields,
           list_transform(raw_fields, lambda field:
               regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fields,
           list_transform([fields[4], fields[6]], lambda field:
               CASE WHEN regexp_full_match(
                             field, '[+-]?(NaN|Infinity|(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?)')
                    THEN TRY_CAST(rtrim(field, 'dDfF') AS DOUBLE) END) AS numbers
    FROM invoice_csv
)
