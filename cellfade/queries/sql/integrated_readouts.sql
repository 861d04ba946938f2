-- Field and lab readouts in one listing, with the number of bins that each lacks.
SELECT origin, readout_id_encrypted, van, readout_time, test_protocol,
       if(isfinite(speicher_soh_pct), speicher_soh_pct, NULL) AS speicher_soh_pct,
       if(isfinite(innenwiderstand_mohm), innenwiderstand_mohm, NULL) AS innenwiderstand_mohm,
       len([value FOR value IN bins IF isfinite(value) IS NOT TRUE])::INTEGER AS n_missing
FROM (
    SELECT *, list_value(*COLUMNS('^(dauer|zaehler|ladungszaehler|entladungszaehler)_')) AS bins
    FROM (SELECT 'field' AS origin, * FROM readouts UNION ALL BY NAME SELECT 'lab' AS origin, * FROM lab_readouts)
)
