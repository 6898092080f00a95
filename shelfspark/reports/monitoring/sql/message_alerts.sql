-- A count too long for an integer is above every limit.
WITH volumes AS (
    SELECT *,
           CASE WHEN sent = total THEN coalesce(try_cast(sent AS INT), 1e9) END AS mailed,
           CASE WHEN bounces IS NOT NULL THEN coalesce(try_cast(bounces AS INT), 1e9) END AS bounced
    FROM {{parsed_logs}}
), raised AS (
    SELECT message_id, sent_at, starts_thread, unnest([
               CASE WHEN kind = 'notice' AND failed THEN 'notice_failure' END,
               CASE WHEN kind = 'bounce' AND failed THEN 'bounce_incomplete' END,
               CASE WHEN mailed > 300 THEN 'high_volume' WHEN mailed < 50 THEN 'low_volume' END,
               CASE WHEN bounced > 35 THEN 'high_bounce' WHEN bounced < 5 THEN 'low_bounce' END
           ]) AS alert
    FROM volumes
)
SELECT * FROM raised WHERE alert IS NOT NULL
