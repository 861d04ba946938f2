-- The rows that can give a vehicle a correlation: both values are present and both columns vary in it.
-- uses: readout_values
WITH varying AS (
    SELECT origin, van, row_no, variable, value FROM readout_values
    WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY origin, van, variable)
    QUALIFY min(value) OVER series < max(value) OVER series
)
SELECT a.origin, a.van, a.variable AS var_i, b.variable AS var_j, a.value AS x, b.value AS y
FROM varying a JOIN varying b USING (row_no)
WHERE a.variable <= b.variable
