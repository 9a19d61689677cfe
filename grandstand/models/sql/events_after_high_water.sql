SELECT * FROM ${accepted_feed_events} WHERE event_ts > ${high_water_mark}
