WITH files AS (
    SELECT file_id, count(*) AS line_count,
           string_agg(line_text || chr(10), '' ORDER BY line_no) AS content,
           row_number() OVER (ORDER BY min(delivered_at), file_id) AS arrival
    FROM invoice_csv
    GROUP BY file_id
    HAVING count(*) >= 2
)
SELECT again.file_id, earlier.file_id AS original_file_id, again.line_count,
       again.line_count = earlier.line_count AS complete
FROM files AS again
JOIN files AS earlier
  ON earlier.arrival < again.arrival AND starts_with(earlier.content, again.content)
QUALIFY row_number() OVER (PARTITION BY again.file_id ORDER BY earlier.arrival) = 1
