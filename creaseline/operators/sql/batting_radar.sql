WITH faced AS (
    SELECT *, batsman_runs AS hit, wide_runs = 0 AND noball_runs = 0 AS legal,
        over_number BETWEEN 1 AND 6 AS early, over_number BETWEEN 16 AND 20 AS late
    FROM deliveries
), careers AS (
    SELECT batsman, sum(hit) AS runs, runs / nullif(count(*) FILTER (legal), 0) AS pace,
        sum(if(hit IN (4, 6), hit, 0)) / nullif(runs, 0) AS power,
        sum(hit) FILTER (early) / nullif(count(*) FILTER (early AND legal), 0) AS early_pace,
        sum(hit) FILTER (late) / nullif(count(*) FILTER (late AND legal), 0) AS late_pace
    FROM faced
    GROUP BY batsman
), knocks AS (
    SELECT batsman, count(*) AS innings, avg(score) / nullif(stddev_samp(score), 0) AS steadiness
    FROM (SELECT batsman, sum(hit) AS score FROM faced GROUP BY batsman, match_id, inning)
    GROUP BY batsman
), dismissed AS (
    SELECT player_dismissed AS batsman, count(*) AS times FROM deliveries GROUP BY ALL
), axes AS (
    SELECT batsman, innings, unnest(range(6)) AS axis,
        unnest([runs / times, pace, power, steadiness, early_pace, late_pace]) AS measure
    FROM careers JOIN knocks USING (batsman) LEFT JOIN dismissed USING (batsman)
), scaled AS (
    SELECT *, min(measure) FILTER (innings >= 30) OVER (PARTITION BY axis) AS low,
        max(measure) FILTER (innings >= 30) OVER (PARTITION BY axis) AS high,
        coalesce(100 * (measure - low) / nullif(high - low, 0), 0) AS score
    FROM axes
)
SELECT batsman, innings, max(score) FILTER (axis = 0) AS average_score,
    max(score) FILTER (axis = 1) AS strike_rate_score, max(score) FILTER (axis = 2) AS boundary_score,
    max(score) FILTER (axis = 3) AS consistency_score, max(score) FILTER (axis = 4) AS powerplay_score,
    max(score) FILTER (axis = 5) AS death_score
FROM scaled
GROUP BY ALL
