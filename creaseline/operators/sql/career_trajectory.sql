WITH seasons AS (
    SELECT batsman, season, sum(batsman_runs)::BIGINT AS runs,
        count(*) FILTER (wide_runs = 0 AND noball_runs = 0) AS balls, count(DISTINCT (match_id, inning)) AS innings
    FROM deliveries
    WHERE batsman IS NOT NULL AND season IS NOT NULL
    GROUP BY ALL
), dismissed AS (
    SELECT player_dismissed AS batsman, season, count(*) AS times FROM deliveries GROUP BY ALL
)
SELECT seasons.*, coalesce(times, 0) AS outs, runs / times AS average, 100 * runs / nullif(balls, 0) AS strike_rate
FROM seasons LEFT JOIN dismissed USING (batsman, season)
