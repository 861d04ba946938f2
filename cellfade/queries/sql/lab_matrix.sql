-- The lab's mean per-pack Spearman matrix.
-- uses: mean_spearman_matrices
SELECT * EXCLUDE (origin) FROM mean_spearman_matrices WHERE origin = 'lab'
