WITH delays AS (
    SELECT envbranch AS branch,
           greatest(0, ceil(date_diff('microsecond', systemtimestamp, loaded_at) / 86400e6))::BIGINT
               AS delay_days
    FROM txlog
    WHERE systemtimestamp IS NOT NULL AND envbranch IS NOT NULL
)
SELECT DISTINCT branch, delay_days, count(*) OVER (PARTITION BY branch, delay_days) AS log_rows,
       cume_dist() OVER (PARTITION BY branch ORDER BY delay_days) AS share_arrived
FROM delays
