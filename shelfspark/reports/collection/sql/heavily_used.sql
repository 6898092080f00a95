SELECT item, bid, nullif(title, '') AS title, branch, cumulativehistory, price
FROM copies
LEFT JOIN titles USING (bid)
WHERE cumulativehistory >= 100
