SELECT *
FROM notices
WHERE noticedeliverytype = 'P' AND processed = 'N' AND noticetype IN ('L1', 'HL', 'O2')
