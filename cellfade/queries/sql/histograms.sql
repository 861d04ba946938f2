-- Every field and lab histogram as an array, with its grid, its status and the bins of its peaks.
-- uses: readout_values
WITH grids(grid, centres, pad_step, search_width) AS (
    VALUES ('soc', [5, 15, 25, 35, 45, 55, 65, 75, 85, 95]::DOUBLE[], 10::DOUBLE, 5::DOUBLE),
           ('temperature', [-7.5, 10, 30, 47.5, 62.5, 80], 10, 5),
           ('range', [0.55, 1.65, 2.75, 4.4, 6.6, 8.8, 10], 0.5, 0.5)
), families(family, grid, pattern) AS (
    VALUES ('pars_dauer_soc', 'soc', 'dauer_soc_#_s'),
           ('pars_dauer_temp', 'temperature', 'dauer_temperatur_#_s'),
           ('pars_zaehler_ladung', 'range', 'zaehler_ladungsbereich_#_n'),
           ('pars_zaehler_entladung', 'range', 'zaehler_entladungsbereich_#_n'),
           ('pars_ladung_temp', 'temperature', 'ladungszaehler_temperaturbereich_#_ah'),
           ('pars_entladung_temp', 'temperature', 'entladungszaehler_temperaturbereich_#_ah')
    UNION ALL
    SELECT 'pars_dauer_soc_temp' || k, 'soc', format('dauer_soc_#_temperatur_{}_s', k) FROM range(1, 7) t(k)
    UNION ALL
    SELECT 'pars_dauer_temp_soc' || k, 'temperature', format('dauer_soc_{}_temperatur_#_s', k) FROM range(1, 11) t(k)
), bins AS (
    SELECT family, grid, pattern, generate_subscripts(centres, 1) AS bin FROM families JOIN grids USING (grid)
), packed AS (
    SELECT origin, row_no, readout_id_encrypted, van, family, grid, list(value ORDER BY bin) AS bin_values,
           CASE WHEN count(value) < count(*) OR min(value) < 0 THEN 'unusable'
                WHEN max(value) = 0 THEN 'empty'
                ELSE 'usable' END AS status
    FROM readout_values JOIN bins ON variable = replace(pattern, '#', bin::VARCHAR)
    GROUP BY ALL
), padded AS (
    SELECT *, [0] || bin_values || [0] AS ys, [centres[1] - pad_step] || centres || [centres[-1] + pad_step] AS xs
    FROM packed JOIN grids USING (grid)
), sloped AS (
    SELECT *, [
        round_even((ys[k + 1] - ys[k]) / (xs[k + 1] - xs[k]) / list_max(ys) * 10000, 0) FOR k IN range(1, len(ys))
    ] AS slopes
    FROM padded
)
SELECT * EXCLUDE (xs, ys, slopes),
       [k FOR k IN range(1, len(slopes)) IF status = 'usable' AND slopes[k] > slopes[k + 1]] AS peak_bins
FROM sloped
