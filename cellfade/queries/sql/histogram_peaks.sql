-- Every peak and shoulder of the field histograms, with the bounds for fitting it.
-- uses: histograms
SELECT readout_id_encrypted, van, family, bin, centres[bin] AS centre, bin_values[bin] AS height,
       20 * height + 0.01 AS amp_max, centre - search_width AS mean_min, centre + search_width AS mean_max
FROM (SELECT *, unnest(peak_bins)::INTEGER AS bin FROM histograms WHERE origin = 'field')
