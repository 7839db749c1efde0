-- The rows of each invoice's highest revision, unless one of them voids it.
SELECT *
FROM restated_lines
QUALIFY revision = max(revision) OVER (PARTITION BY invoice_no)
    AND NOT bool_or(voided) OVER (PARTITION BY invoice_no, revision)
