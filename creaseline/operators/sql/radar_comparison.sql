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
    SELECT batsman, runs,
        unnest(['average', 'strike_rate', 'boundary_pct', 'consistency', 'powerplay_sr', 'death_sr']) AS measure,
        unnest([runs / times, 100 * pace, 100 * power, steadiness, 100 * early_pace, 100 * late_pace]) AS value
    FROM careers JOIN knocks USING (batsman) LEFT JOIN dismissed USING (batsman)
    WHERE innings >= 30
)
SELECT batsman, measure, value,
    coalesce(100 * (value - min(value) OVER axis) / nullif(max(value) OVER axis - min(value) OVER axis, 0), 0) AS score
FROM axes
WINDOW axis AS (PARTITION BY measure)
QUALIFY dense_rank() OVER (ORDER BY runs DESC, batsman) <= 2
