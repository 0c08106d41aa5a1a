-- Each play once in its month and once in its year.
-- uses: led_plays
SELECT *, date_trunc(period_type, played_at)::TIMESTAMP AS period_start,
    left(played_at::VARCHAR, label_length) AS period_label
FROM led_plays, (VALUES ('month', 7), ('year', 4)) AS periods (period_type, label_length)
