-- Each vehicle's Spearman correlation between a bin column and health.
-- The first plus the last position of a tie is twice its average rank.
-- uses: readout_values
WITH ranked AS (
    SELECT origin, van, variable,
           if(used, rank() OVER (series ORDER BY value) + count(*) OVER (series ORDER BY value), NULL) AS x,
           if(used, rank() OVER (series ORDER BY health) + count(*) OVER (series ORDER BY health), NULL) AS y
    FROM (SELECT *, value + health IS NOT NULL AS used FROM readout_values WHERE is_bin)
    WINDOW series AS (PARTITION BY origin, van, variable, used)
)
SELECT origin, van, variable, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM ranked GROUP BY ALL
