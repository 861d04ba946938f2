-- Each bin column's Pearson correlation with health over all rows, within vehicles and between them.
-- uses: readout_values
WITH points AS (
    SELECT van, variable, if(health IS NULL, NULL, value) AS x, if(value IS NULL, NULL, health) AS y
    FROM readout_values WHERE origin = 'field' AND is_bin
), pooled AS (
    SELECT variable, count(x) AS n_rows, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r_pooled
    FROM points GROUP BY variable
), per_vehicle(variable, r, x, y) AS (
    SELECT variable, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END,
           round(avg(x), 9), round(avg(y), 9)
    FROM points GROUP BY variable, van
), over_vehicles AS (
    SELECT variable, count(r) AS n_vehicles, avg(r) AS r_within,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r_between
    FROM per_vehicle GROUP BY variable
)
SELECT variable, n_rows, n_vehicles, r_pooled, r_within, r_between FROM pooled JOIN over_vehicles USING (variable)
