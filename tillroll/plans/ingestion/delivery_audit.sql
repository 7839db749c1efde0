SELECT file_id,
       count(*) AS line_count,
       count(*) FILTER (is_header) AS header_lines,
       first(is_header ORDER BY line_no) AS starts_with_header,
       count(*) FILTER (NOT is_header AND len(fields) < 8) AS short_lines,
       count(*) FILTER (NOT is_header AND len(fields) = 8) AS regular_lines,
       count(*) FILTER (NOT is_header AND len(fields) > 8) AS wide_lines,
       count(*) FILTER (NOT is_header AND len(string_split(line_text, '"')) % 2 = 0)
           AS odd_quote_lines
FROM csv_lines
GROUP BY file_id
