-- One Spearman matrix over all complete field readouts, without constant variables.
-- uses: complete_field_values
WITH ranks AS (
    SELECT row_no, variable, rank() OVER (series ORDER BY value) + count(*) OVER (series ORDER BY value) AS rank
    FROM complete_field_values
    WINDOW series AS (PARTITION BY variable)
    QUALIFY min(value) OVER series < max(value) OVER series
)
SELECT a.variable AS var_i, b.variable AS var_j, corr(a.rank, b.rank) AS r, count(*) AS n_rows
FROM ranks a JOIN ranks b USING (row_no)
WHERE (SELECT count(DISTINCT variable) FROM ranks) > 1
GROUP BY ALL
