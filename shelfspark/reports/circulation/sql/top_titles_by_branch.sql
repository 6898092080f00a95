WITH borrowed AS (
    SELECT k.branch, t.bid, t.title, count(DISTINCT (k.item, k.systemtimestamp)) AS checkouts
    FROM {{desk_checkouts}} k
    JOIN copies c ON c.item = k.item
    JOIN titles t ON t.bid = c.bid AND t.bibtype = 0 AND t.acqtype = 0
    GROUP BY ALL
)
SELECT branch, (row_number() OVER (PARTITION BY branch ORDER BY checkouts DESC, bid))::INT AS place,
       bid, title, checkouts,
       (SELECT count(*) FROM copies c WHERE c.bid = b.bid AND c.branch = b.branch) AS local_copies
FROM borrowed b
QUALIFY place <= 10
