WITH weekly AS (
    SELECT
        date_trunc('week', event_ts)::DATE AS week_start,
        category_id AS team_id,
        sum(time_spent_seconds)::BIGINT AS seconds
    FROM raw_user_content_events
    JOIN ${content_category_rollup} USING (content_id)
    WHERE category_level = 'team'
    GROUP BY ALL
),
gains AS (
    SELECT
        this.week_start,
        this.team_id,
        this.seconds AS total_seconds,
        coalesce(previous.seconds, 0) AS previous_seconds,
        total_seconds - previous_seconds AS gain_seconds
    FROM weekly AS this
    LEFT JOIN weekly AS previous
        ON previous.team_id = this.team_id AND previous.week_start = this.week_start - 7
)
SELECT
    week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY gain_seconds DESC, team_id)::INTEGER
        AS week_rank,
    * EXCLUDE (week_start)
FROM gains
WHERE gain_seconds > 0 AND week_start > (SELECT min(event_ts)::DATE FROM raw_user_content_events)
QUALIFY week_rank <= 10
