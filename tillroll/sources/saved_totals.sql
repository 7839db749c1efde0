-- The sound lines of the saved totals files.
SELECT report, period_start, pieces[1] AS key, TRY_CAST(pieces[2] AS BIGINT) AS total
FROM (
    SELECT *,
           regexp_replace(line_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed,
           list_transform(string_split(trimmed, chr(9)), lambda piece:
               regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS pieces
    FROM totals_tsv
)
WHERE len(pieces) = 2
  AND regexp_full_match(pieces[2], '[+-]?[0-9]+')
  AND TRY_CAST(pieces[2] AS BIGINT) IS NOT NULL
