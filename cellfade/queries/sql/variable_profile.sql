-- How often each numeric column is present, its range and spread, and in how many vehicles it varies.
-- uses: readout_values
WITH over_rows AS (
    SELECT origin, variable, count(value) AS n_present, count(*) - count(value) AS n_missing,
           count(*) FILTER (value = 0) AS n_zero, min(value) AS min_value, max(value) AS max_value,
           avg(value) AS mean_value, stddev_samp(value) AS stddev_value
    FROM readout_values GROUP BY ALL
), over_vehicles AS (
    SELECT origin, variable, count(*) FILTER (n_values > 0) AS n_vehicles, count(*) FILTER (n_values > 1) AS n_varying
    FROM (SELECT origin, variable, van, count(DISTINCT value) AS n_values FROM readout_values GROUP BY ALL)
    GROUP BY ALL
)
SELECT * FROM over_rows JOIN over_vehicles USING (origin, variable)
