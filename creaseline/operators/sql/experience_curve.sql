SELECT career_year, sum(batsman_runs) / count(DISTINCT batsman) AS avg_runs,
    100 * sum(batsman_runs) / nullif(count(*) FILTER (wide_runs = 0 AND noball_runs = 0), 0) AS strike_rate,
    count(DISTINCT (batsman, match_id, inning)) AS innings
FROM (
    SELECT *, (dense_rank() OVER (PARTITION BY batsman ORDER BY season))::INT AS career_year
    FROM deliveries
    WHERE batsman IS NOT NULL AND season IS NOT NULL
)
GROUP BY career_year
