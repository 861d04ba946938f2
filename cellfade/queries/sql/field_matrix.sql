-- The fleet's mean per-vehicle Spearman matrix.
-- uses: mean_spearman_matrices
SELECT * EXCLUDE (origin) FROM mean_spearman_matrices WHERE origin = 'field'
