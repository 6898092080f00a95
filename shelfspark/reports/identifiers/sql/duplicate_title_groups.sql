WITH RECURSIVE tagged AS (
    SELECT * FROM {{title_identifiers}}
), links AS (
    SELECT DISTINCT a.bid, b.bid AS other
    FROM tagged a
    JOIN tagged b ON a.identifier = b.identifier AND a.bid <> b.bid
), reached(bid, other) AS (
    SELECT bid, bid FROM links
    UNION
    SELECT r.bid, l.other FROM reached r JOIN links l ON l.bid = r.other
)
SELECT r.bid, min(r.other) AS group_bid, count(*) AS group_size,
       coalesce(sum(h.holds), 0)::BIGINT AS group_holds
FROM reached r
LEFT JOIN {{hold_counts}} h ON h.bid = r.other
GROUP BY r.bid
