-- Each vehicle's Pearson correlation between a bin column and health.
-- uses: readout_values
SELECT van, variable, count(x) AS n_rows, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
FROM (
    SELECT van, variable, if(health IS NULL, NULL, value) AS x, if(value IS NULL, NULL, health) AS y
    FROM readout_values WHERE origin = 'field' AND is_bin
)
GROUP BY ALL
