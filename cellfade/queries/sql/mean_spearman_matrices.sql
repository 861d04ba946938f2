-- The mean per-vehicle Spearman matrix of the field and of the lab, without empty variables.
-- uses: readout_values, varying_pairs
WITH ranked AS (
    SELECT origin, van, var_i, var_j,
           rank() OVER (series ORDER BY x) + count(*) OVER (series ORDER BY x) AS x,
           rank() OVER (series ORDER BY y) + count(*) OVER (series ORDER BY y) AS y
    FROM varying_pairs
    WINDOW series AS (PARTITION BY origin, van, var_i, var_j)
), per_vehicle AS (
    SELECT origin, van, var_i, var_j, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM ranked GROUP BY ALL
), means AS (
    SELECT origin, var_i AS low, var_j AS high, avg(r) AS r, count(r) AS n_vehicles FROM per_vehicle GROUP BY ALL
), kept AS (
    SELECT DISTINCT origin, unnest([low, high]) AS variable FROM means WHERE low != high AND r IS NOT NULL
)
SELECT a.origin, a.variable AS var_i, b.variable AS var_j, r, coalesce(n_vehicles, 0) AS n_vehicles
FROM kept a
JOIN kept b ON a.origin = b.origin
LEFT JOIN means ON means.origin = a.origin
    AND low = least(a.variable, b.variable) AND high = greatest(a.variable, b.variable)
