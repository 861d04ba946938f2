-- Every delivered readout with its faults.
WITH checked AS (
    SELECT readout_id_encrypted, van, received_at, [
        if(coalesce(readout_id_encrypted, '') = '', 'no_id', NULL),
        if(coalesce(van, '') = '', 'no_van', NULL),
        if(readout_id_encrypted != '' AND count(*) OVER (PARTITION BY readout_id_encrypted) > 1, 'repeated_id', NULL),
        if(isfinite(speicher_soh_pct), NULL, 'missing_target'),
        if(isfinite(speicher_soh_pct) AND speicher_soh_pct NOT BETWEEN 0 AND 100, 'target_range', NULL),
        if(list_bool_or([isfinite(value) IS NOT TRUE FOR value IN bins]), 'missing_bin', NULL),
        if(list_bool_or([isfinite(value) AND value < 0 FOR value IN bins]), 'negative_bin', NULL)
    ] AS findings
    FROM (SELECT *, list_value(*COLUMNS('^(dauer|zaehler|ladungszaehler|entladungszaehler)_')) AS bins FROM readouts)
)
SELECT readout_id_encrypted, van, received_at, list_count(findings) = 0 AS is_valid,
       [finding FOR finding IN findings IF finding IS NOT NULL] AS reasons
FROM checked
