SELECT bowler, count(*) AS total_wickets,
    100 * count(*) FILTER (how = 'bowled') / total_wickets AS bowled_pct,
    100 * count(*) FILTER (how = 'caught') / total_wickets AS caught_pct,
    100 * count(*) FILTER (how = 'lbw') / total_wickets AS lbw_pct,
    100 * count(*) FILTER (how = 'stumped') / total_wickets AS stumped_pct,
    100 * count(*) FILTER (how = 'run out') / total_wickets AS run_out_pct
FROM (
    SELECT bowler,
        [t FOR t IN ['bowled', 'caught', 'lbw', 'stumped', 'run out'] IF contains(lower(dismissal_kind), t)][1] AS how
    FROM deliveries
    WHERE is_wicket = 1 AND bowler IS NOT NULL
)
GROUP BY bowler
ORDER BY total_wickets DESC, bowler
LIMIT 20
