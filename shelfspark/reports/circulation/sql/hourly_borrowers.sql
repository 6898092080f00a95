SELECT circdate, circday, circhour, branch, count(DISTINCT patronid) AS transactions
FROM {{desk_checkouts}}
GROUP BY circdate, circday, circhour, branch
