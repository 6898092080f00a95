SELECT bid, vendorcode, destination, copycount, statusdate, newest_copy,
       date_diff('microsecond', statusdate, TIMESTAMP '2019-01-07') / 86400e6 AS days_waiting
FROM {{received_lines}}
JOIN (SELECT bid, max(creationdate) AS newest_copy FROM copies GROUP BY bid) USING (bid)
WHERE statusdate > newest_copy
