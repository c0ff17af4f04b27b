WITH leaders AS (
    SELECT batsman FROM deliveries GROUP BY batsman ORDER BY sum(batsman_runs) DESC, batsman NULLS LAST LIMIT 30
), outs AS (
    SELECT player_dismissed AS batsman,
        [t FOR t IN ['bowled', 'caught', 'lbw', 'run out', 'stumped'] IF contains(lower(dismissal_kind), t)][1] AS how
    FROM deliveries
    WHERE player_dismissed IN (FROM leaders)
)
SELECT batsman,
    100 * count(*) FILTER (how = 'bowled') / count(*) AS bowled_pct,
    100 * count(*) FILTER (how = 'caught') / count(*) AS caught_pct,
    100 * count(*) FILTER (how = 'lbw') / count(*) AS lbw_pct,
    100 * count(*) FILTER (how = 'run out') / count(*) AS run_out_pct,
    100 * count(*) FILTER (how = 'stumped') / count(*) AS stumped_pct,
    count(*) AS dismissals
FROM outs
GROUP BY batsman
