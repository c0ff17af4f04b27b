WITH points AS (
    SELECT batsman, count(*) AS innings, avg(score) AS avg_runs, avg_runs / nullif(stddev_samp(score), 0) AS consistency
    FROM (SELECT batsman, sum(batsman_runs) AS score FROM deliveries GROUP BY batsman, match_id, inning)
    WHERE batsman IS NOT NULL
    GROUP BY batsman
), clubs AS (
    SELECT DISTINCT ON (batsman) batsman, batting_team AS primary_team
    FROM deliveries
    WHERE batting_team IS NOT NULL
    GROUP BY batsman, batting_team
    ORDER BY sum(batsman_runs) DESC, batting_team
)
SELECT batsman, primary_team, innings, avg_runs, consistency,
    row_number() OVER (ORDER BY consistency DESC, batsman) <= 10 AS labelled
FROM points LEFT JOIN clubs USING (batsman)
WHERE innings >= 50 AND consistency IS NOT NULL
