-- The latest delivery of each readout, and how often it came.
SELECT readout_id_encrypted, van, readout_time, received_at, health AS speicher_soh_pct,
       min(received_at) OVER deliveries AS first_received_at, count(*) OVER deliveries AS n_deliveries
FROM (SELECT *, if(isfinite(speicher_soh_pct), speicher_soh_pct, NULL) AS health FROM readouts)
WHERE readout_id_encrypted IS NOT NULL
WINDOW deliveries AS (PARTITION BY readout_id_encrypted)
QUALIFY row_number() OVER (
    deliveries ORDER BY received_at DESC, health DESC NULLS LAST, readout_time DESC NULLS LAST, van DESC NULLS LAST
) = 1
