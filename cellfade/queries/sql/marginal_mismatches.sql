-- The bins in which a one-axis histogram differs from the summed joint one by over a minute.
-- uses: histograms
WITH marginals AS (
    SELECT row_no, readout_id_encrypted, van, grid AS axis, unnest(bin_values) AS marginal,
           generate_subscripts(bin_values, 1)::INTEGER AS bin,
           if(grid = 'soc', 'pars_dauer_temp_soc', 'pars_dauer_soc_temp') AS slices
    FROM histograms WHERE origin = 'field' AND family IN ('pars_dauer_soc', 'pars_dauer_temp')
), joints AS (
    SELECT row_no, family, list_sum(bin_values) AS joint_sum
    FROM histograms WHERE list_count(bin_values) = len(bin_values)
)
SELECT readout_id_encrypted, van, axis, bin, marginal, joint_sum
FROM marginals JOIN joints ON marginals.row_no = joints.row_no AND family = slices || bin
WHERE abs(marginal - joint_sum) > 60
