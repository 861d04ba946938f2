-- One Pearson matrix over all complete field readouts. It has all its cells even if there is no such readout.
-- uses: readout_values, complete_field_values
WITH measured AS (
    SELECT var_i, var_j, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r, count(*) AS n_rows
    FROM complete_field_values a(row_no, var_i, x) JOIN complete_field_values b(row_no, var_j, y) USING (row_no)
    GROUP BY var_i, var_j
), variables AS (
    SELECT DISTINCT origin, variable FROM readout_values WHERE origin = 'field'
)
SELECT a.variable AS var_i, b.variable AS var_j, if(a.variable = b.variable, 1, r) AS r, coalesce(n_rows, 0) AS n_rows
FROM variables a
JOIN variables b USING (origin)
LEFT JOIN measured ON measured.var_i = a.variable AND measured.var_j = b.variable
