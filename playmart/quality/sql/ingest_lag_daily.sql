WITH days AS (
    SELECT ingested_at::DATE AS ingest_date, count(*) AS n,
        count(*) FILTER (played_at > ingested_at) AS future_count,
        count(*) FILTER (ingested_at > played_at + INTERVAL 6 HOUR) AS late_count,
        list_sort(list(date_diff('microsecond', played_at, ingested_at) / 1e6)) AS lags
    FROM plays WHERE played_at IS NOT NULL GROUP BY ALL
)
SELECT ingest_date, n AS play_count, future_count, late_count, lags[(n + 1) // 2] AS median_lag_seconds,
    lags[(95 * n + 99) // 100] AS p95_lag_seconds, lags[n] AS max_lag_seconds
FROM days
