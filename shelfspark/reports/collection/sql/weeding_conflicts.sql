WITH candidates AS (
    SELECT item, bid, branch, count(*) OVER (PARTITION BY bid) AS idle
    FROM {{holdable_copies}}
    WHERE statusdate <= TIMESTAMP '2019-01-07' - INTERVAL 1080 DAY
)
SELECT item, bid, branch, coalesce(h.holds, 0) AS holds, items - idle AS remaining,
       if(h.holds > 0, 'has_holds', 'last_copies') AS conflict
FROM candidates
JOIN {{holdable_counts}} USING (bid)
LEFT JOIN {{hold_counts}} h USING (bid)
WHERE h.holds > 0 OR items = idle
