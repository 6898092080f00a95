WITH queues AS (
    SELECT bid, patronid, min(transdate) AS placed_at,
           row_number() OVER (PARTITION BY bid ORDER BY min(transdate) NULLS LAST, patronid) AS place
    FROM holds
    WHERE transcode = 'R*' AND bid IS NOT NULL AND patronid <> ''
    GROUP BY bid, patronid
)
SELECT bid, patronid, placed_at, place, coalesce(c.items, 0) AS items,
       (place + c.items - 1) // c.items AS turn
FROM queues
LEFT JOIN {{holdable_counts}} c USING (bid)
