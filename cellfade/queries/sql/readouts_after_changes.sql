-- The readouts after each id's newest change has replaced or withdrawn its rows.
WITH winners AS (
    SELECT * FROM readout_updates WHERE readout_id_encrypted IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY readout_id_encrypted ORDER BY update_id DESC) = 1
), merged AS (
    SELECT * FROM readouts ANTI JOIN winners USING (readout_id_encrypted)
    UNION ALL BY NAME
    SELECT * FROM winners WHERE change_type != 'delete'
)
SELECT readout_id_encrypted, van, readout_time,
       if(isfinite(speicher_soh_pct), speicher_soh_pct, NULL) AS speicher_soh_pct,
       list_sum([value FOR value IN times IF isfinite(value)]) AS soc_seconds, update_id
FROM (SELECT *, list_value(*COLUMNS('^dauer_soc_[0-9]+_s$')) AS times FROM merged)
