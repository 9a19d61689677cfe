-- The last week's true counts, with the plain daily mean that a forecast has to beat.
WITH dated AS (
    SELECT
        platform_type,
        first_event_ts::DATE AS day,
        min(first_event_ts::DATE) OVER () AS first_day,
        max(last_event_ts::DATE) OVER () - 6 AS cut
    FROM ${described_interactions}
)
SELECT
    platform_type,
    forecast_date,
    count(*) FILTER (day = forecast_date) AS actual_interactions,
    count(*) FILTER (day < cut) / any_value(cut - first_day) AS earlier_daily_mean
FROM (SELECT *, cut + unnest(range(7))::INTEGER AS forecast_date FROM dated)
GROUP BY platform_type, forecast_date
HAVING bool_or(day < cut)
