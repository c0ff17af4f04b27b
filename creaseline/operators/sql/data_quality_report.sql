WITH gaps AS (
    SELECT 'cricket_matches' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM cricket_matches) ON COLUMNS(*))
    UNION ALL
    SELECT 'deliveries', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM deliveries) ON COLUMNS(*))
)
SELECT table_name, 'nulls' AS metric, name AS column_name, value AS count_value, NULL::DATE AS date_value
FROM gaps
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY value DESC, name) <= 10
UNION ALL SELECT table_name, 'columns', '', count(*), NULL FROM gaps GROUP BY table_name
UNION ALL SELECT 'cricket_matches', 'rows', '', count(*), NULL FROM cricket_matches
UNION ALL SELECT 'deliveries', 'rows', '', count(*), NULL FROM deliveries
UNION ALL SELECT 'cricket_matches', 'first_date', '', NULL, min(match_date) FROM cricket_matches
UNION ALL SELECT 'cricket_matches', 'last_date', '', NULL, max(match_date) FROM cricket_matches
UNION ALL SELECT 'cricket_matches', 'teams', '', count(DISTINCT name), NULL
    FROM (SELECT unnest([team1, team2, winner, toss_winner]) AS name FROM cricket_matches)
UNION ALL SELECT 'deliveries', 'players', '', count(DISTINCT name), NULL
    FROM (SELECT unnest([batsman, non_striker, bowler, player_dismissed, fielder]) AS name FROM deliveries)
