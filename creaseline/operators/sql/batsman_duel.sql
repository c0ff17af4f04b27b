WITH scores AS (
    SELECT match_id, batsman, sum(batsman_runs) AS runs FROM deliveries WHERE batsman IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, dense_rank() OVER (ORDER BY career DESC, batsman) AS place
    FROM (SELECT *, sum(runs) OVER (PARTITION BY batsman) AS career FROM scores)
)
SELECT a.batsman AS player_a, b.batsman AS player_b, count(*) AS matches,
    count(*) FILTER (a.runs > b.runs) AS player_a_better, count(*) FILTER (a.runs < b.runs) AS player_b_better,
    count(*) FILTER (a.runs = b.runs) AS ties
FROM ranked a JOIN ranked b ON a.match_id = b.match_id AND a.place = 1 AND b.place = 2
GROUP BY ALL
