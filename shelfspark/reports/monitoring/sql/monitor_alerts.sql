SELECT message_id, alert
FROM {{message_alerts}}
WHERE starts_thread AND sent_at > '2019-01-06' AND sent_at < '2019-01-07'
