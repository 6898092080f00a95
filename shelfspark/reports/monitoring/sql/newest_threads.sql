SELECT (row_number() OVER (ORDER BY sent_at DESC, thread_id))::INT AS place,
       thread_id, message_id, sent_at, subject, messages
FROM {{parsed_logs}}
WHERE starts_thread
QUALIFY place <= 4
