SELECT bid, count(*) AS items FROM {{holdable_copies}} GROUP BY bid
