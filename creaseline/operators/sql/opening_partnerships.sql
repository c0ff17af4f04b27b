WITH placed AS (
    SELECT *, (over_number - 1) * 6 + ball AS place FROM deliveries
), marked AS (
    SELECT *, min(place) FILTER (is_wicket = 1) OVER (PARTITION BY match_id, inning) AS falls_at FROM placed
), stands AS (
    SELECT if(batsman < non_striker, batsman, non_striker) AS batter1,
        if(batsman < non_striker, non_striker, batsman) AS batter2,
        sum(total_runs) FILTER (falls_at IS NULL OR place <= falls_at) OVER (PARTITION BY match_id, inning) AS stand
    FROM marked
    QUALIFY row_number() OVER (
        PARTITION BY match_id, inning ORDER BY place, over_number, batsman NULLS LAST, non_striker NULLS LAST
    ) = 1
)
SELECT batter1, batter2, count(*) AS innings_together, avg(stand) AS avg_partnership_runs,
    100 * count(*) FILTER (stand >= 50) / count(*) AS fifty_plus_pct, avg(stand) >= 50 AS fifty_plus_flag
FROM stands
GROUP BY batter1, batter2
HAVING count(*) >= 10
