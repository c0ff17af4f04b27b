WITH faced AS (
    SELECT *, batsman_runs AS hit, wide_runs = 0 AND noball_runs = 0 AS legal,
        over_number BETWEEN 1 AND 6 AS early, over_number BETWEEN 7 AND 15 AS mid, over_number BETWEEN 16 AND 20 AS late
    FROM deliveries
), careers AS (
    SELECT batsman, count(DISTINCT match_id) AS matches, sum(hit)::BIGINT AS runs, count(*) FILTER (legal) AS balls,
        sum(if(hit IN (4, 6), hit, 0))::BIGINT AS boundary_runs,
        100 * sum(hit) FILTER (early) / nullif(count(*) FILTER (early AND legal), 0) AS powerplay_sr,
        100 * sum(hit) FILTER (mid) / nullif(count(*) FILTER (mid AND legal), 0) AS middle_sr,
        100 * sum(hit) FILTER (late) / nullif(count(*) FILTER (late AND legal), 0) AS death_sr
    FROM faced
    GROUP BY batsman
), knocks AS (
    SELECT batsman, count(*) AS innings, avg(score) AS avg_runs, stddev_samp(score) AS std_runs,
        count(*) FILTER (score BETWEEN 50 AND 99) AS fifties, count(*) FILTER (score >= 100) AS hundreds
    FROM (SELECT batsman, sum(hit) AS score FROM faced GROUP BY batsman, match_id, inning)
    GROUP BY batsman
), dismissed AS (
    SELECT player_dismissed AS batsman, count(*) AS times FROM deliveries GROUP BY ALL
)
SELECT batsman, matches, runs, balls, boundary_runs, innings, avg_runs, std_runs, fifties, hundreds,
    coalesce(times, 0) AS outs, powerplay_sr, middle_sr, death_sr, runs / times AS average,
    100 * runs / nullif(balls, 0) AS strike_rate, 100 * boundary_runs / nullif(runs, 0) AS boundary_pct,
    avg_runs / nullif(std_runs, 0) AS consistency
FROM careers JOIN knocks USING (batsman) LEFT JOIN dismissed USING (batsman)
