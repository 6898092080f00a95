SELECT * EXCLUDE (noticebranch) FROM {{detailed_notices}} WHERE noticedate >= '2019-01-04'
