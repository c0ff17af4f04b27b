WITH grounds AS (
    SELECT m.venue, sum(total_runs) / count(DISTINCT match_id) AS venue_avg
    FROM cricket_matches m JOIN deliveries USING (match_id)
    WHERE inning = 1
    GROUP BY m.venue
)
SELECT match_id, inning, batting_team, (sum(total_runs) FILTER (over_number <= 10))::BIGINT AS runs_at_over10,
    count(*) FILTER (over_number <= 10 AND is_wicket = 1) AS wickets_at_over10,
    sum(total_runs)::BIGINT AS final_score, m.venue, venue_avg
FROM deliveries JOIN cricket_matches m USING (match_id) JOIN grounds ON grounds.venue = m.venue
WHERE batting_team IS NOT NULL
GROUP BY ALL
HAVING min(over_number) <= 10
