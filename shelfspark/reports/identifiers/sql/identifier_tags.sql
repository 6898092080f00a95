SELECT bid, worddata
FROM title_tags
WHERE tagnumber IN ('020', '024', '028') AND bid IN (SELECT bid FROM titles)
