WITH recent AS (
    SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b,
        (row_number() OVER latest_first)::INT AS recency, match_id, season, match_date, winner,
        first_value(winner) OVER latest_first AS streak_team,
        min(winner) OVER latest_first = max(winner) OVER latest_first AS unbroken
    FROM cricket_matches
    WHERE team1 <> team2
    WINDOW latest_first AS (
        PARTITION BY least(team1, team2), greatest(team1, team2) ORDER BY match_date DESC NULLS FIRST, match_id DESC
    )
    QUALIFY recency <= 10
)
SELECT * EXCLUDE (unbroken), (count(*) FILTER (unbroken) OVER (PARTITION BY team_a, team_b))::INT AS streak
FROM recent
