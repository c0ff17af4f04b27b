WITH marked AS (
    SELECT *, min(over_number) FILTER (is_wicket = 1) OVER (PARTITION BY match_id, inning) AS fell FROM deliveries
), scored AS (
    SELECT 'overs' AS scheme, sum(total_runs) AS score,
        CASE WHEN fell >= 7 THEN '7+' WHEN fell >= 4 THEN '4-6' WHEN fell >= 1 THEN '1-3' ELSE 'No Wicket' END AS bucket
    FROM marked
    GROUP BY match_id, inning, batting_team, fell
    UNION ALL
    SELECT 'phase', sum(total_runs),
        CASE WHEN fell BETWEEN 1 AND 6 THEN 'early' WHEN fell BETWEEN 7 AND 15 THEN 'middle' ELSE 'late' END
    FROM marked
    GROUP BY match_id, inning, fell
)
SELECT scheme, bucket AS wicket_bucket, avg(score) AS avg_final_score, count(*) AS innings
FROM scored
GROUP BY ALL
