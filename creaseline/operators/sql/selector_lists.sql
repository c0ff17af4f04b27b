SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY entry) AS place
FROM (
    SELECT unnest(['season', 'team', 'team', 'venue']) AS list_name, unnest([season, team1, team2, venue]) AS entry
    FROM cricket_matches
    UNION
    SELECT unnest(['batsman', 'bowler']), unnest([batsman, bowler]) FROM deliveries
)
WHERE entry IS NOT NULL
