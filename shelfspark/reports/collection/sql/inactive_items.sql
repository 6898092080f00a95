SELECT item, bid, branch, status, statusdate,
       date_diff('microsecond', statusdate, TIMESTAMP '2019-01-07') / 86400e6 / 30 AS months_idle
FROM copies
WHERE months_idle >= 36
