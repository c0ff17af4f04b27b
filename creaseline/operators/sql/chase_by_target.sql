WITH sides AS (
    SELECT match_id, inning, batting_team AS team, sum(total_runs) AS score FROM deliveries GROUP BY ALL
), buckets(target_bucket, bucket_order, low, high) AS (
    VALUES ('<140', 1, NULL, 139), ('140-150', 2, 140, 150), ('151-160', 3, 151, 160), ('161-170', 4, 161, 170),
        ('171-180', 5, 171, 180), ('181-190', 6, 181, 190), ('191-200', 7, 191, 200), ('200+', 8, 201, NULL)
)
SELECT target_bucket, bucket_order, count(*) AS matches,
    100 * count(*) FILTER (chasing.team = winner) / count(*) AS chase_success_rate
FROM cricket_matches m
JOIN sides setting ON setting.match_id = m.match_id AND setting.inning = 1
JOIN sides chasing ON chasing.match_id = m.match_id AND chasing.inning = 2
JOIN buckets ON (setting.score + 1 BETWEEN low AND high) IS NOT FALSE
GROUP BY ALL
