WITH aged AS (
    SELECT branch, location,
           CASE WHEN regexp_full_match(publishingdate, '[1-9][0-9]{3}')
                THEN try_cast(publishingdate AS INT) END AS published,
           date_diff('microsecond', creationdate, TIMESTAMP '2019-01-07') / 86400e6 AS days_owned,
           date_diff('microsecond', statusdate, TIMESTAMP '2019-01-07') / 86400e6 AS days_idle
    FROM copies
    JOIN titles USING (bid)
    WHERE bibtype = 0 AND acqtype = 0 AND branch IS NOT NULL AND location IS NOT NULL
)
SELECT branch, location, count(*) AS copies, count(*) - count(published) AS undated,
       median(published) AS median_year,
       avg(days_owned / 365) FILTER (days_owned >= 0) AS mean_years_owned,
       avg(days_idle / 30) FILTER (days_idle >= 0) AS mean_months_idle
FROM aged
GROUP BY branch, location
