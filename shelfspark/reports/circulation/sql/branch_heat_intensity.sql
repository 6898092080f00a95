WITH counts AS (
    SELECT * FROM {{hourly_borrowers}}
), grid AS (
    SELECT branch, (cell % 24)::INT AS circhour, (cell // 24 + 1)::INT AS circday
    FROM (SELECT branch, unnest(range(168)) AS cell FROM (SELECT DISTINCT branch FROM counts))
), cells AS (
    SELECT branch, circhour, circday, coalesce(sum(transactions), 0)::BIGINT AS n
    FROM grid
    LEFT JOIN counts USING (branch, circhour, circday)
    GROUP BY branch, circhour, circday
), scales AS (
    SELECT branch, min(n) AS low, quantile_cont(n, 0.75) AS mid, max(n) AS high
    FROM cells
    GROUP BY branch
)
SELECT branch, circhour, circday, n AS transactions,
       CASE
           WHEN n = low THEN 0
           WHEN n = high THEN 1
           WHEN n <= mid THEN 0.5 * (n - low) / (mid - low)
           ELSE 0.5 + 0.5 * (n - mid) / (high - mid)
       END::DOUBLE AS intensity
FROM cells
JOIN scales USING (branch)
