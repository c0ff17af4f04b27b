WITH latest AS (
    SELECT id, season_year AS season
    FROM raw_matches
    WHERE id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY id)
), stored AS (
    SELECT season, true AS is_match, NULL AS runs FROM latest
    UNION ALL
    SELECT season, false, try_cast(regexp_extract(total_runs, '^ *(-?\d{1,9})(\.0)? *$', 1) AS INT)
    FROM raw_deliveries LEFT JOIN latest USING (id)
    WHERE id IS NOT NULL
)
SELECT season, count(*) FILTER (is_match) AS match_rows, count(*) FILTER (NOT is_match) AS delivery_rows,
    coalesce(sum(runs), 0)::BIGINT AS total_runs
FROM stored
GROUP BY season
