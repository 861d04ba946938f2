-- Each bin column's mean lab correlation with health when one pack at a time is left out.
-- uses: health_correlations
WITH left_out AS (
    SELECT variable, r AS own, avg(r) OVER packs AS of_all,
           (sum(r) OVER packs - r) / nullif(count(r) OVER packs - 1, 0) AS of_others
    FROM health_correlations WHERE origin = 'lab'
    WINDOW packs AS (PARTITION BY variable)
)
SELECT variable, avg(own) AS r, count(own) AS n_vehicles, min(of_others) AS min_r, max(of_others) AS max_r,
       count(*) FILTER ((abs(round(of_others, 9)) >= 0.8) != (abs(round(of_all, 9)) >= 0.8)) AS n_flips
FROM left_out GROUP BY variable
