WITH days AS (
    SELECT DISTINCT customer_id, stock_code, sale_date FROM purchase_lines WHERE stock_code <> ''
), needed AS (
    SELECT greatest(5, 0.03 * count(DISTINCT customer_id)) AS customers FROM days
), one_step AS (
    SELECT customer_id, [stock_code] AS steps, min(sale_date) AS reached
    FROM days
    GROUP BY customer_id, steps
    QUALIFY count(*) OVER (PARTITION BY steps) >= (SELECT customers FROM needed)
), two_steps AS (
    SELECT customer_id, list_append(s.steps, stock_code) AS longer, min(sale_date) AS reached
    FROM one_step AS s JOIN days USING (customer_id)
    WHERE sale_date > s.reached
    GROUP BY customer_id, longer
    QUALIFY count(*) OVER (PARTITION BY longer) >= (SELECT customers FROM needed)
), followed AS (
    SELECT customer_id, longer AS steps FROM two_steps
    UNION ALL
    SELECT customer_id, list_append(longer, stock_code)
    FROM two_steps
    JOIN (SELECT customer_id, stock_code, max(sale_date) AS last_day FROM days GROUP BY ALL)
         USING (customer_id)
    WHERE last_day > reached
)
SELECT array_to_string(steps, '>') AS stock_codes, CAST(len(steps) AS INTEGER) AS step_count,
       count(*) AS customer_count
FROM followed
GROUP BY steps
HAVING count(*) >= (SELECT customers FROM needed)
