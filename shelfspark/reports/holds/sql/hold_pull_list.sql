WITH on_shelf AS (
    SELECT * FROM {{holdable_copies}} WHERE status IN ('S', 'ST')
), pickups AS (
    SELECT bid, patronid, first(renew ORDER BY transdate NULLS LAST, renew NULLS LAST) AS pickup_branch
    FROM holds WHERE transcode = 'R*' GROUP BY bid, patronid
), served AS (
    SELECT bid, patronid, placed_at, place, pickup_branch
    FROM {{hold_queue_positions}} q JOIN pickups USING (bid, patronid)
    WHERE place <= (SELECT count(*) FROM on_shelf s WHERE s.bid = q.bid)
), at_pickup AS (
    SELECT branch, location, cn, item, bid, patronid, placed_at, pickup_branch
    FROM (SELECT *, row_number() OVER (PARTITION BY bid, branch ORDER BY item) AS turn FROM on_shelf)
    JOIN (SELECT *, pickup_branch AS branch,
                 row_number() OVER (PARTITION BY bid, pickup_branch ORDER BY place) AS turn
          FROM served) USING (bid, branch, turn)
)
SELECT * FROM at_pickup
UNION ALL
SELECT branch, location, cn, item, bid, patronid, placed_at, pickup_branch
FROM (SELECT *, row_number() OVER (PARTITION BY bid ORDER BY item) AS turn
      FROM on_shelf ANTI JOIN at_pickup USING (item))
JOIN (SELECT *, row_number() OVER (PARTITION BY bid ORDER BY place) AS turn
      FROM served ANTI JOIN at_pickup USING (bid, patronid)) USING (bid, turn)
