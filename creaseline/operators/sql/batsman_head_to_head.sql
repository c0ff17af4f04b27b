WITH scores AS (
    SELECT match_id, batsman, sum(batsman_runs) AS runs FROM deliveries GROUP BY ALL
)
SELECT a.batsman AS player_a, b.batsman AS player_b, count(*) AS matches,
    count(*) FILTER (a.runs > b.runs) AS player_a_better, count(*) FILTER (a.runs < b.runs) AS player_b_better,
    count(*) FILTER (a.runs = b.runs) AS ties
FROM scores a JOIN scores b ON a.match_id = b.match_id AND a.batsman < b.batsman
GROUP BY ALL
