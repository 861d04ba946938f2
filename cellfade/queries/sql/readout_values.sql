-- One row per field or lab readout and numeric column. Missing values are null.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, speicher_soh_pct AS health, *
    FROM (SELECT 'field' AS origin, * FROM readouts UNION ALL BY NAME SELECT 'lab' AS origin, * FROM lab_readouts)
)
SELECT origin, row_no, readout_id_encrypted, van, readout_time, variable,
       regexp_matches(variable, '^(dauer|zaehler|ladungszaehler|entladungszaehler)_') AS is_bin,
       if(isfinite(health), health, NULL) AS health,
       if(isfinite(value), value, NULL) AS value
FROM numbered UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS('_(pct|s|n|ah|mohm)$')))
WHERE origin = 'lab' OR variable != 'innenwiderstand_mohm'
