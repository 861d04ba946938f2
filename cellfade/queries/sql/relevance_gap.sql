-- Each bin column's mean correlation with health in the lab and in the field.
-- uses: health_correlations
SELECT *, lab_r - field_r AS gap,
       CASE WHEN abs(round(lab_r, 9)) >= 0.8 AND abs(round(field_r, 9)) >= 0.8 THEN 'both'
            WHEN abs(round(lab_r, 9)) >= 0.8 THEN 'lab'
            WHEN abs(round(field_r, 9)) >= 0.8 THEN 'field'
            ELSE 'neither' END AS relevant_in
FROM (
    SELECT variable, avg(r) FILTER (origin = 'lab') AS lab_r, avg(r) FILTER (origin = 'field') AS field_r
    FROM health_correlations GROUP BY variable
)
