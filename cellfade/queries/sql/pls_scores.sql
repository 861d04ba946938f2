-- Each identified field readout's score for every group.
-- uses: readout_values, pls_fits
SELECT readout_id_encrypted, fits.van, health AS speicher_soh_pct, format('pls_n{}_{}', size, seed) AS feature,
       CASE status WHEN 'fitted' THEN sum(weight * (value - mean_value) / nullif(stddev_value, 0))
                   WHEN 'constant_target' THEN 0
                   ELSE max(value) FILTER (member = seed) END AS score
FROM readout_values JOIN pls_fits fits ON variable = member AND readout_values.van IS NOT DISTINCT FROM fits.van
WHERE origin = 'field' AND readout_id_encrypted IS NOT NULL
GROUP BY row_no, readout_id_encrypted, fits.van, health, size, seed, status
