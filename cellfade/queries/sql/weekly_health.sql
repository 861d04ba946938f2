-- Mean health and late or incomplete readouts per UTC week and battery type.
SELECT date_trunc('week', make_timestamp(epoch_us(readout_time)))::DATE AS week_start,
       coalesce(pack_type, 'unknown') AS pack_type,
       count(*) AS n_rows,
       count(*) FILTER (epoch_us(received_at) - epoch_us(readout_time) > 86400e6) AS n_late,
       count(*) FILTER (list_bool_or([isfinite(value) IS NOT TRUE FOR value IN bins])) AS n_incomplete,
       avg(speicher_soh_pct) FILTER (speicher_soh_pct BETWEEN 0 AND 100) AS mean_soh
FROM (SELECT *, list_value(*COLUMNS('^(dauer|zaehler|ladungszaehler|entladungszaehler)_')) AS bins FROM readouts)
LEFT JOIN vehicles USING (van)
WHERE readout_time IS NOT NULL
GROUP BY ALL
