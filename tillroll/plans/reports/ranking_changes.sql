WITH ranked AS (
    SELECT report, period_start, key, TRY_CAST(sum(total) AS BIGINT) AS total,
           rank() OVER (PARTITION BY report, period_start ORDER BY sum(total) DESC) AS rank
    FROM saved_totals
    GROUP BY report, period_start, key
), compared AS (
    SELECT report, period_start,
           lag(period_start) OVER (PARTITION BY report ORDER BY period_start) AS previous_start
    FROM (SELECT DISTINCT report, period_start FROM ranked)
    QUALIFY previous_start IS NOT NULL
), later AS (
    SELECT ranked.* FROM ranked JOIN compared USING (report, period_start)
), earlier AS (
    SELECT c.report, c.period_start, key, total AS previous_total, rank AS previous_rank
    FROM compared AS c
    JOIN ranked AS r ON r.report = c.report AND r.period_start = c.previous_start
)
SELECT report, period_start, key, total, rank, previous_total, previous_rank
FROM later FULL JOIN earlier USING (report, period_start, key)
