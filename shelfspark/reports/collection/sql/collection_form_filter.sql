SELECT item, bid, status, branch, location, media, creationdate, statusdate, editdate
FROM copies
WHERE creationdate >= '2005-11-01' AND creationdate < '2018-11-01' AND statusdate >= '2016-01-01'
  AND status IN ('S', 'C', 'SM') AND branch IN (3, 4, 6, 10) AND media BETWEEN 1 AND 11
