-- How often each combination of peak bins occurs in the field and in the lab.
-- uses: histograms
SELECT family, if(status = 'usable', array_to_string(peak_bins, ','), status) AS pattern,
       count(*) FILTER (origin = 'field') AS field_rows,
       count(DISTINCT van) FILTER (origin = 'field') AS field_vehicles,
       count(*) FILTER (origin = 'lab') AS lab_rows,
       count(DISTINCT van) FILTER (origin = 'lab') AS lab_packs
FROM histograms GROUP BY ALL
