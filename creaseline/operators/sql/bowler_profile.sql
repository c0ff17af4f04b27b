WITH scoped AS (
    FROM deliveries WHERE season <> 'All' UNION ALL SELECT * REPLACE ('All' AS season) FROM deliveries
), bowled AS (
    SELECT *, total_runs - bye_runs - legbye_runs - penalty_runs AS cost, wide_runs = 0 AND noball_runs = 0 AS legal,
        over_number BETWEEN 1 AND 6 AS early, over_number BETWEEN 7 AND 15 AS mid, over_number BETWEEN 16 AND 20 AS late
    FROM scoped
    WHERE bowler IS NOT NULL
)
SELECT bowler, season, count(DISTINCT match_id) AS matches, count(*) FILTER (is_wicket = 1) AS wickets,
    coalesce(6 * sum(cost) / nullif(count(*) FILTER (legal), 0), 0) AS economy,
    coalesce(sum(cost) / nullif(wickets, 0), 0) AS average,
    coalesce(count(*) FILTER (legal) / nullif(wickets, 0), 0) AS strike_rate,
    6 * sum(cost) FILTER (early) / nullif(count(*) FILTER (early AND legal), 0) AS powerplay_economy,
    6 * sum(cost) FILTER (mid) / nullif(count(*) FILTER (mid AND legal), 0) AS middle_economy,
    6 * sum(cost) FILTER (late) / nullif(count(*) FILTER (late AND legal), 0) AS death_economy
FROM bowled
GROUP BY bowler, season
