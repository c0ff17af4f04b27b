SELECT id AS match_id, coalesce(try_cast(regexp_extract(inning, '^ *(-?\d{1,9})(\.0)? *$', 1) AS INT), 0) AS inning,
    if(id IN (SELECT match_id FROM deliveries), 'replaced', 'inserted') AS merge_action, count(*) AS delivery_rows,
    coalesce(sum(try_cast(regexp_extract(total_runs, '^ *(-?\d{1,9})(\.0)? *$', 1) AS INT)), 0)::BIGINT AS runs,
    count(wicket_player_dismissed) AS wickets
FROM raw_deliveries
WHERE id IS NOT NULL
GROUP BY 1, 2, 3
UNION ALL
SELECT match_id, inning, 'kept', count(*), sum(total_runs)::BIGINT, count(*) FILTER (is_wicket = 1)
FROM deliveries
WHERE match_id NOT IN (SELECT id FROM raw_deliveries WHERE id IS NOT NULL)
GROUP BY match_id, inning
