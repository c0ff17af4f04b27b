WITH finals AS (
    FROM cricket_matches
    QUALIFY if(
        count(*) FILTER (lower(match_type) = 'final') OVER () > 0,
        lower(match_type) = 'final',
        row_number() OVER (PARTITION BY season ORDER BY match_date DESC NULLS FIRST, match_id DESC) = 1
    )
)
SELECT season, winner AS champion, count(*) AS titles,
    (sum(count(*)) OVER (PARTITION BY winner))::BIGINT AS total_titles
FROM finals
WHERE season IS NOT NULL
GROUP BY season, winner
