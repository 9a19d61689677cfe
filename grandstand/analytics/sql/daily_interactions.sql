SELECT date_id, date, count(user_id) AS interactions
FROM ${date_dim}
LEFT JOIN ${interactions} USING (date_id)
GROUP BY ALL
