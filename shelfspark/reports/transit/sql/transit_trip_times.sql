WITH moves AS (
    SELECT DISTINCT item, systemtimestamp, envbranch, transactiontype
    FROM {{movements}}
    WHERE envbranch IS NOT NULL
), trips AS (
    SELECT a.envbranch AS origin, b.envbranch AS destination,
           date_diff('microsecond', a.systemtimestamp, b.systemtimestamp) / 3600e6 AS hours
    FROM moves a
    JOIN moves b ON b.item = a.item AND b.systemtimestamp > a.systemtimestamp
    WHERE a.transactiontype = 'DS'
    QUALIFY row_number() OVER (PARTITION BY a.item, a.systemtimestamp, a.envbranch
                               ORDER BY b.systemtimestamp, b.envbranch) = 1
)
SELECT origin, destination, count(*) AS trips, median(hours) AS median_hours,
       count(*) FILTER (hours > 120) AS slow_trips
FROM trips
GROUP BY origin, destination
