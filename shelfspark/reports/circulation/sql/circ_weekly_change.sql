WITH weekly AS (
    SELECT branch, date_trunc('week', circdate)::DATE AS week_start, sum(transactions)::BIGINT AS n
    FROM {{circ_trends}}
    GROUP BY ALL
), grid AS (
    SELECT branch, DATE '2018-01-01' + 7 * unnest(range(53))::INT AS week_start
    FROM (SELECT DISTINCT branch FROM weekly)
), filled AS (
    SELECT branch, week_start, coalesce(n, 0) AS transactions
    FROM grid
    LEFT JOIN weekly USING (branch, week_start)
)
SELECT *, transactions - lag(transactions) OVER (PARTITION BY branch ORDER BY week_start) AS change,
       avg(transactions) OVER (PARTITION BY branch ORDER BY week_start ROWS 3 PRECEDING) AS mean_4_weeks
FROM filled
