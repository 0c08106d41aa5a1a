WITH members AS (
    SELECT listener_id, date_trunc('month', min(played_at))::DATE AS cohort_month FROM plays GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, played_at)::INT AS months_since, cohort_size,
    count(DISTINCT listener_id) AS active_listeners, active_listeners / cohort_size AS retention
FROM plays
JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM members) USING (listener_id)
WHERE played_at IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
