WITH cells AS (
    SELECT circhour, circday, coalesce(transactions, 0) AS n
    FROM {{hours_of_week}}
    LEFT JOIN (SELECT * FROM {{hourly_borrowers}}
               WHERE branch = 3 AND circdate BETWEEN '2018-06-01' AND '2018-08-31')
        USING (circhour, circday)
)
SELECT circhour,
       (sum(n) FILTER (circday = 1))::BIGINT AS sun,
       (sum(n) FILTER (circday = 2))::BIGINT AS mon,
       (sum(n) FILTER (circday = 3))::BIGINT AS tue,
       (sum(n) FILTER (circday = 4))::BIGINT AS wed,
       (sum(n) FILTER (circday = 5))::BIGINT AS thu,
       (sum(n) FILTER (circday = 6))::BIGINT AS fri,
       (sum(n) FILTER (circday = 7))::BIGINT AS sat
FROM cells
GROUP BY circhour
