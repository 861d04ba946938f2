-- The time that the fleet and the lab spend in each cell of state of charge by temperature.
-- uses: readout_values
WITH per_vehicle AS (
    SELECT origin, van, variable, if(van IS NULL, 0, greatest(max(value), 0)) AS seconds
    FROM readout_values WHERE variable LIKE 'dauer_soc_%_temperatur_%' GROUP BY origin, van, variable
), cells AS (
    SELECT split_part(variable, '_', 3)::INTEGER AS soc_bin, split_part(variable, '_', 5)::INTEGER AS temp_bin,
           sum(if(origin = 'field', seconds, 0)) AS field_seconds, sum(if(origin = 'lab', seconds, 0)) AS lab_seconds,
           count(*) FILTER (origin = 'field' AND seconds > 0) AS field_vehicles,
           count(*) FILTER (origin = 'lab' AND seconds > 0) AS lab_packs
    FROM per_vehicle GROUP BY ALL
)
SELECT *, field_seconds / nullif(sum(field_seconds) OVER (), 0) AS field_share,
       lab_seconds / nullif(sum(lab_seconds) OVER (), 0) AS lab_share,
       field_seconds > 0 AND lab_seconds = 0 AS untested
FROM cells
