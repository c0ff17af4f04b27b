WITH batsmen AS (
    SELECT batsman FROM deliveries WHERE batsman IS NOT NULL GROUP BY 1 ORDER BY sum(batsman_runs) DESC, 1 LIMIT 10
), bowlers AS (
    SELECT bowler
    FROM deliveries
    WHERE bowler IS NOT NULL AND is_wicket = 1
        AND coalesce(dismissal_kind, '') NOT IN ('run out', 'retired hurt', 'retired out', 'obstructing the field')
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 10
)
SELECT batsman, bowler, sum(batsman_runs)::BIGINT AS runs, count(*) FILTER (wide_runs = 0) AS balls,
    100 * runs / nullif(balls, 0) AS strike_rate
FROM deliveries
WHERE batsman IN (FROM batsmen) AND bowler IN (FROM bowlers)
GROUP BY batsman, bowler
