-- The bin columns whose mean lab correlation with health reaches 0.8 in magnitude.
-- uses: health_correlations
SELECT * FROM (
    SELECT variable, round(avg(r), 9) AS r, count(r) AS n_vehicles
    FROM health_correlations WHERE origin = 'lab' GROUP BY variable
)
WHERE abs(r) >= 0.8
