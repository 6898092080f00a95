SELECT bid, count(*) AS holds FROM holds WHERE transcode = 'R*' AND bid IS NOT NULL GROUP BY bid
