WITH logs AS (
    SELECT message_id, thread_id, sender, sent_at, subject, coalesce(body, '') AS text,
           CASE WHEN subject LIKE '%notice%' THEN 'notice' WHEN subject LIKE '%bounce%' THEN 'bounce' END
               AS kind,
           row_number() OVER (PARTITION BY thread_id ORDER BY sent_at, message_id) = 1 AS starts_thread,
           count(*) OVER (PARTITION BY thread_id) AS messages
    FROM monitor_messages
    WHERE label = 'logs'
), counted AS (
    SELECT *,
           if(kind = 'notice', nullif(regexp_extract(text, 'Sent 0*([0-9]+) out of [0-9]', 1), ''), NULL)
               AS sent,
           if(kind = 'notice', nullif(regexp_extract(text, 'Sent [0-9]+ out of 0*([0-9]+)', 1), ''), NULL)
               AS total,
           if(kind = 'bounce', nullif(regexp_extract(text, '0*([0-9]+) Messages found', 1), ''), NULL)
               AS bounces,
           if(kind = 'notice', text LIKE '%relay ok%', text ILIKE '%parsed%' AND text ILIKE '%shutdown%')
               AS markers_ok
    FROM logs
)
SELECT * EXCLUDE (text),
       NOT (markers_ok AND coalesce(sent = total, bounces IS NOT NULL)) AS failed
FROM counted
