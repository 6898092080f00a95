WITH cells AS (
    SELECT branch, circday, circhour, sum(transactions)::BIGINT AS n, max(transactions) AS busiest
    FROM {{hourly_borrowers}}
    GROUP BY branch, circday, circhour
)
SELECT branch, (row_number() OVER (PARTITION BY branch ORDER BY n DESC, circday, circhour))::INT AS place,
       circday, circhour, n AS transactions, n / sum(n) OVER (PARTITION BY branch) AS share, busiest
FROM cells
WHERE n > 0
QUALIFY place <= 5
