WITH runs AS (
    SELECT sender, kind, sent_at::DATE AS run_date FROM {{log_metrics}} WHERE sender <> ''
), days AS (
    SELECT sender, unnest(generate_series(first_day, DATE '2019-01-06', INTERVAL 1 DAY))::DATE AS run_date
    FROM (SELECT sender, min(run_date) AS first_day FROM runs GROUP BY sender)
)
SELECT sender, unnest(['notice', 'bounce']) AS kind, run_date FROM days
EXCEPT
SELECT sender, kind, run_date FROM runs
