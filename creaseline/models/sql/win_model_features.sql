WITH grounds AS (
    SELECT m.venue, sum(total_runs) / count(DISTINCT match_id) AS venue_avg_score
    FROM cricket_matches m JOIN deliveries USING (match_id)
    WHERE inning = 1
    GROUP BY m.venue
)
SELECT match_id, inning, batting_team, sum(total_runs)::BIGINT AS powerplay_score,
    count(*) FILTER (is_wicket = 1) AS pp_wickets_lost, if(batting_team = m.toss_winner, 1, 0) AS toss_won,
    if(inning = 1, 1, 0) AS batting_first, venue_avg_score, if(batting_team = winner, 1, 0) AS win
FROM deliveries JOIN cricket_matches m USING (match_id) JOIN grounds ON grounds.venue = m.venue
WHERE over_number BETWEEN 1 AND 6 AND batting_team IS NOT NULL
GROUP BY ALL
