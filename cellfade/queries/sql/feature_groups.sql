-- The exclusive groups that the supplied matrices give under the limits 0.8 and 0.9.
WITH RECURSIVE field AS (
    SELECT col_names AS seed, member, if(isnan(r), NULL, r) AS field_r
    FROM field_corr UNPIVOT INCLUDE NULLS (r FOR member IN (COLUMNS(* EXCLUDE (col_names))))
), lab AS (
    SELECT col_names AS name, if(isnan(speicher_soh_pct), NULL, speicher_soh_pct) AS lab_r,
           list_position(json_keys(to_json(lab_corr)), col_names) AS place
    FROM lab_corr
    WHERE col_names != 'speicher_soh_pct' AND col_names IN (SELECT seed FROM field WHERE seed = member)
), candidates AS (
    SELECT seed, list(member) AS wanted, row_number() OVER (ORDER BY own.lab_r, own.place) AS turn
    FROM field JOIN lab own ON own.name = seed JOIN lab other ON other.name = member
    WHERE own.place + other.place IS NOT NULL AND abs(own.lab_r) >= 0.8 AND (member = seed OR abs(field_r) > 0.9)
    GROUP BY seed, own.lab_r, own.place
), turns(turn, seed, members, used) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, []::VARCHAR[], []::VARCHAR[]
    UNION ALL
    SELECT next.turn, next.seed,
           if(next.seed IN used, [], list_filter(wanted, lambda name: name NOT IN used)),
           if(next.seed IN used, used, used || wanted)
    FROM turns JOIN candidates next ON next.turn = turns.turn + 1
)
SELECT member, (dense_rank() OVER (ORDER BY turn))::INTEGER AS group_no, seed, lab_r,
       if(member = seed, NULL, field_r) AS field_r
FROM (SELECT turn, seed, unnest(members) AS member FROM turns)
JOIN field USING (seed, member)
JOIN lab ON lab.name = member
