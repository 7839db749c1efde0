WITH originals AS (
    SELECT *, last_day(make_timestamp(epoch_us(received_at))) AS received FROM invoice_lines
), revised AS (
    SELECT *, last_day(make_timestamp(epoch_us(received_at))) AS received FROM restated_lines
), month_ends AS (
    SELECT received AS as_of FROM originals UNION SELECT received FROM revised
), highest AS (
    SELECT * FROM revised JOIN month_ends ON received <= as_of
    QUALIFY revision = max(revision) OVER (PARTITION BY as_of, invoice_no)
), standing AS (
    SELECT as_of, country, quantity * unit_price AS amount
    FROM (SELECT * FROM originals JOIN month_ends ON received <= as_of)
    ANTI JOIN highest USING (as_of, invoice_no)
    UNION ALL
    SELECT as_of, country, quantity * unit_price FROM highest
    QUALIFY NOT bool_or(voided) OVER (PARTITION BY as_of, invoice_no)
)
SELECT as_of, country, count(*) AS line_count, round(sum(amount), 4) AS revenue
FROM standing
WHERE country <> '' AND amount IS NOT NULL
GROUP BY as_of, country
