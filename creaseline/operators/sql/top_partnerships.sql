SELECT if(batsman < non_striker, batsman, non_striker) AS batter1,
    if(batsman < non_striker, non_striker, batsman) AS batter2,
    sum(batsman_runs)::BIGINT AS runs, count(*) FILTER (wide_runs = 0) AS balls,
    100 * runs / nullif(balls, 0) AS strike_rate
FROM deliveries
GROUP BY 1, 2
ORDER BY runs DESC, batter1 NULLS LAST, batter2 NULLS LAST
LIMIT 20
