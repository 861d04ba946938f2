-- Every field histogram as one array, with its status and total.
-- uses: histograms
SELECT readout_id_encrypted, van, family, grid, bin_values, status,
       if(status = 'unusable', NULL, list_sum(bin_values)) AS total
FROM histograms WHERE origin = 'field'
