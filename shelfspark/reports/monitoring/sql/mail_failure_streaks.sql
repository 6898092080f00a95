WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY sender, kind ORDER BY sent_at, message_id)
               - row_number() OVER (PARTITION BY sender, kind, failed ORDER BY sent_at, message_id)
               AS streak,
           lead(message_id) OVER (PARTITION BY sender, kind ORDER BY sent_at, message_id) IS NULL AS is_last
    FROM {{parsed_logs}}
    WHERE starts_thread AND kind IS NOT NULL AND sender <> ''
)
SELECT first(message_id ORDER BY sent_at, message_id) AS first_message_id, sender, kind,
       min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS runs, bool_or(is_last) AS ongoing
FROM numbered
WHERE failed
GROUP BY sender, kind, streak
HAVING count(*) >= 2
