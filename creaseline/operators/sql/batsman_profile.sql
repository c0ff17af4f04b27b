WITH faced AS (
    SELECT *, batsman_runs AS hit, wide_runs = 0 AS counts,
        over_number BETWEEN 1 AND 6 AS early, over_number BETWEEN 7 AND 15 AS mid, over_number BETWEEN 16 AND 20 AS late
    FROM deliveries
), careers AS (
    SELECT batsman, count(DISTINCT match_id) AS matches, sum(hit)::BIGINT AS runs, count(*) FILTER (counts) AS balls,
        100 * sum(hit) FILTER (early) / nullif(count(*) FILTER (early AND counts), 0) AS powerplay_sr,
        100 * sum(hit) FILTER (mid) / nullif(count(*) FILTER (mid AND counts), 0) AS middle_sr,
        100 * sum(hit) FILTER (late) / nullif(count(*) FILTER (late AND counts), 0) AS death_sr
    FROM faced
    GROUP BY batsman
), knocks AS (
    SELECT batsman, count(*) FILTER (score BETWEEN 50 AND 99) AS fifties, count(*) FILTER (score >= 100) AS hundreds
    FROM (SELECT batsman, sum(hit) AS score FROM faced GROUP BY batsman, match_id, inning)
    GROUP BY batsman
), dismissed AS (
    SELECT player_dismissed AS batsman, count(*) AS times FROM deliveries GROUP BY ALL
)
SELECT batsman, matches, runs, balls, coalesce(runs / times, 0) AS average,
    if(balls = 0, 0, 100 * runs / balls) AS strike_rate, fifties, hundreds, powerplay_sr, middle_sr, death_sr
FROM careers JOIN knocks USING (batsman) LEFT JOIN dismissed USING (batsman)
