-- uses: daily_listening_totals
SELECT date_trunc('month', play_date)::DATE AS month_start, list_sort(list(total_minutes)) AS minutes
FROM daily_listening_totals
WHERE play_date IS NOT NULL AND total_minutes IS NOT NULL
GROUP BY ALL
