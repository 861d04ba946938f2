-- How each bin column's correlation with health is distributed over the vehicles.
-- uses: health_correlations
SELECT variable, count(r) AS n_vehicles, avg(r) AS mean_r, stddev_samp(r) AS stddev_r,
       min(r) AS min_r, median(r) AS median_r, max(r) AS max_r,
       count(*) FILTER (abs(round(r, 9)) >= 0.8) AS n_relevant
FROM health_correlations WHERE origin = 'field' GROUP BY variable
