-- Each vehicle's first and latest plausible health by its own clock.
WITH snapshots AS (
    SELECT van, readout_time, speicher_soh_pct AS health FROM readouts
    WHERE van IS NOT NULL AND readout_time IS NOT NULL AND speicher_soh_pct BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY van, readout_time ORDER BY received_at DESC, speicher_soh_pct) = 1
)
SELECT van, min(readout_time) AS first_time, arg_min(health, readout_time) AS first_soh,
       max(readout_time) AS last_time, arg_max(health, readout_time) AS last_soh, first_soh - last_soh AS soh_loss
FROM snapshots GROUP BY van
