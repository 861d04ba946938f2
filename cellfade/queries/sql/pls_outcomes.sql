-- How many vehicles and rows are fitted in each group, and why the others are not.
-- uses: pls_fits
SELECT seed, status, count(*) AS n_vehicles, sum(n_rows)::BIGINT AS n_rows
FROM pls_fits WHERE member = seed GROUP BY ALL
