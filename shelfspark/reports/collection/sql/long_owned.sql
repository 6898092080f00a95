SELECT item, bid, branch, creationdate,
       date_diff('microsecond', creationdate, TIMESTAMP '2019-01-07') / 86400e6 / 365 AS years_owned
FROM copies
WHERE years_owned >= 10
