WITH cells AS (
    SELECT circhour, circday, coalesce(sum(transactions), 0)::BIGINT AS transactions
    FROM {{hours_of_week}}
    LEFT JOIN (SELECT * FROM {{hourly_borrowers}} WHERE year(circdate) = 2018) USING (circhour, circday)
    GROUP BY circhour, circday
)
SELECT *, coalesce((transactions - min(transactions) OVER ())
                   / nullif(max(transactions) OVER () - min(transactions) OVER (), 0), 0) AS intensity
FROM cells
