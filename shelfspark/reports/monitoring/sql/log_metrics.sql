SELECT message_id, sender, sent_at, kind, try_cast(sent AS BIGINT) AS sent,
       try_cast(total AS BIGINT) AS total, try_cast(bounces AS BIGINT) AS bounces, markers_ok
FROM {{parsed_logs}}
WHERE starts_thread AND kind IS NOT NULL
