-- Each counter's growth between consecutive snapshots of a vehicle against the change in health.
-- uses: readout_values
WITH snapshots AS (
    SELECT van, readout_time, variable, max(value) AS value, max(health) AS health
    FROM readout_values
    WHERE origin = 'field' AND is_bin AND van IS NOT NULL AND readout_time IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT variable, round(value - lag(value) OVER history, 6) AS growth,
           round(health - lag(health) OVER history, 6) AS health_change
    FROM snapshots WINDOW history AS (PARTITION BY van, variable ORDER BY readout_time)
), points AS (
    SELECT variable, growth, growth >= 0 AND health_change IS NOT NULL AS used,
           if(used, growth, NULL) AS x, if(used, health_change, NULL) AS y
    FROM changes
)
SELECT variable, count(x) AS n_intervals, count(*) FILTER (growth < 0) AS n_resets,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM points GROUP BY variable
