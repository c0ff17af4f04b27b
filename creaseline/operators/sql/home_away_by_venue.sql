WITH entries AS (
    SELECT unnest([team1, team2]) AS team, venue, neutral_venue, winner FROM cricket_matches
), homes AS (
    SELECT team, venue AS home_venue
    FROM entries
    WHERE venue IS NOT NULL
    GROUP BY team, venue
    QUALIFY row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, venue) = 1
)
SELECT team,
    CASE WHEN neutral_venue = 1 THEN 'neutral' WHEN venue = home_venue THEN 'home' ELSE 'away' END AS venue_type,
    home_venue, count(*) AS matches, count(*) FILTER (team = winner) AS wins, 100 * wins / matches AS win_pct
FROM entries LEFT JOIN homes USING (team)
WHERE team IS NOT NULL
GROUP BY 1, 2, 3
