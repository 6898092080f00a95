WITH aged AS (
    SELECT *, date_diff('microsecond', creationdate, TIMESTAMP '2019-01-07')::HUGEINT AS age
    FROM copies
)
SELECT item, bid, branch, cumulativehistory, creationdate,
       cumulativehistory / (age / 86400e6 / 365) AS circs_per_year
FROM aged
WHERE age > 0 AND cumulativehistory::HUGEINT * 365 * 86400 * 1000000 >= 15 * age
