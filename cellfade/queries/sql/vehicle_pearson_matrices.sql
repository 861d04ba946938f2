-- The upper triangle of each vehicle's Pearson matrix of health and the time per state of charge.
-- uses: readout_values
WITH chosen AS (
    SELECT van, row_no, variable, value, place
    FROM readout_values JOIN range(11) bins(place)
        ON variable = if(place = 0, 'speicher_soh_pct', format('dauer_soc_{}_s', place))
    WHERE origin = 'field'
), points AS (
    SELECT a.van, a.variable AS var_i, b.variable AS var_j,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM chosen a JOIN chosen b USING (row_no)
    WHERE a.place <= b.place
)
SELECT van, var_i, var_j, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r, count(x) AS n_rows
FROM points GROUP BY ALL
