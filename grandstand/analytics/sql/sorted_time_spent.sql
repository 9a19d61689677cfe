SELECT content_type, platform_type, list(time_spent_seconds ORDER BY time_spent_seconds) AS seconds
FROM ${described_interactions}
GROUP BY ALL
