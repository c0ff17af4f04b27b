SELECT date_trunc('hour', bowled_at::TIMESTAMP) AS hour_start, count(DISTINCT event_id) AS events,
    count(*) - count(DISTINCT event_id) AS repeats, count(DISTINCT event_id) FILTER (voided) AS voided_events,
    count(DISTINCT event_id) FILTER (epoch_us(sent_at) - epoch_us(bowled_at) > 600000000) AS late_events,
    count(DISTINCT event_id) FILTER (
        NOT voided AND (batting_team IS NULL OR batsman IS NULL OR bowler IS NULL OR total_runs IS NULL)
    ) AS incomplete_events
FROM ball_feed
GROUP BY 1
