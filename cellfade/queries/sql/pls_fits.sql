-- Per vehicle and grouped column: whether its group can be fitted, and its part of the model.
-- uses: readout_values, feature_groups
WITH members AS (
    SELECT van, seed, member, count(*) AS n_rows, count(value + health) < count(*) AS has_gap,
           min(health) < max(health) AS health_varies, avg(value) AS mean_value,
           if(min(value) < max(value), stddev_samp(value), 0) AS stddev_value,
           if(min(value) < max(value) AND min(health) < max(health), corr(value, health), 0) AS r
    FROM readout_values JOIN feature_groups ON variable = member
    WHERE origin = 'field' GROUP BY ALL
), weighted AS (
    SELECT *, count(*) OVER model AS size, r / nullif(sqrt(sum(r * r) OVER model), 0) AS unit_r,
           CASE WHEN n_rows < 2 THEN 'too_few_rows'
                WHEN bool_or(has_gap) OVER model THEN 'missing_values'
                WHEN NOT health_varies THEN 'constant_target'
                WHEN max(abs(r)) OVER model <= 1e-9 THEN 'no_signal'
                ELSE 'fitted' END AS status,
           abs(r) >= max(abs(r)) OVER model - 1e-9 * sqrt(sum(r * r) OVER model) AS is_largest
    FROM members WINDOW model AS (PARTITION BY van, seed)
)
SELECT van, seed, member, size, status, n_rows, mean_value, stddev_value,
       unit_r * first_value(sign(r)) OVER (PARTITION BY van, seed ORDER BY is_largest DESC, member) AS weight
FROM weighted
