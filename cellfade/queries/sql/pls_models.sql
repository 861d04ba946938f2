-- The fitted per-vehicle models.
-- uses: pls_fits
SELECT van, member, seed, n_rows, mean_value, stddev_value, weight FROM pls_fits WHERE status = 'fitted'
