-- The fleet's mean per-vehicle Pearson matrix.
-- uses: readout_values, varying_pairs
WITH per_vehicle AS (
    SELECT van, var_i AS low, var_j AS high, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM varying_pairs WHERE origin = 'field' GROUP BY ALL
), variables AS (
    SELECT DISTINCT origin, variable FROM readout_values WHERE origin = 'field'
)
SELECT a.variable AS var_i, b.variable AS var_j, avg(r) AS r, count(r) AS n_vehicles
FROM variables a
JOIN variables b USING (origin)
LEFT JOIN per_vehicle ON low = least(a.variable, b.variable) AND high = greatest(a.variable, b.variable)
GROUP BY ALL
