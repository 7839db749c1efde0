WITH RECURSIVE namings AS (
    SELECT stock_code, regexp_replace(description, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
           sum(units) AS units
    FROM invoice_lines
    WHERE units > 0 AND unit_price > 0 AND isfinite(unit_price) AND stock_code <> ''
    GROUP BY stock_code, name
), reachable(stock_code, other) AS (
    SELECT stock_code, stock_code FROM namings
    UNION
    SELECT r.stock_code, b.stock_code
    FROM reachable AS r
    JOIN namings AS a ON a.stock_code = r.other AND a.name <> ''
    JOIN namings AS b ON b.name = a.name
), codes AS (
    SELECT stock_code, CAST(sum(units) AS BIGINT) AS units_sold FROM namings GROUP BY stock_code
)
SELECT r.stock_code, min(r.other) AS group_code, count(*) AS group_size, own.units_sold,
       CAST(sum(member.units_sold) AS BIGINT) AS group_units
FROM reachable AS r
JOIN codes AS own ON own.stock_code = r.stock_code
JOIN codes AS member ON member.stock_code = r.other
GROUP BY r.stock_code, own.units_sold
