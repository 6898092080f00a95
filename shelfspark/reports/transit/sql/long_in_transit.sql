WITH legs AS (
    SELECT item, false AS for_hold, branch AS destination, NULL AS patronid
    FROM copies
    WHERE status IN ('I', 'IT') AND statusdate < '2019-01-02'
    UNION
    SELECT c.item, true, h.renew, nullif(h.patronid, '')
    FROM copies c
    JOIN holds h ON h.item = c.item AND h.transcode = 'IH' AND h.renew > 0
    WHERE c.status = 'IH' AND c.statusdate < '2019-01-02'
), cases AS (
    SELECT DISTINCT l.item, l.destination, l.patronid, nullif(s.envbranch_code, '') AS desk,
           s.systemtimestamp AS transit_date
    FROM legs l
    JOIN txlog s ON s.item = nullif(l.item, '')
    WHERE s.transactiontype IN ('DC', 'DN', 'DS') AND s.systemtimestamp < '2019-01-02'
      AND (NOT l.for_hold OR s.envbranch_code <> '')
    QUALIFY s.systemtimestamp = max(s.systemtimestamp) OVER (PARTITION BY l.item)
), described AS (
    SELECT k.item, nullif(t.title, '') AS title, nullif(c.cn, '') AS cn,
           nullif(shelf.name, '') AS locname, k.transit_date,
           if(regexp_full_match(k.desk, 'E(0[1-9]|1[0-4])'), 'BR' || k.desk[2:], 'BR13') AS transit_from,
           nullif(goal.abbrev, '') AS transit_to, nullif(home.abbrev, '') AS owning, k.patronid
    FROM cases k
    JOIN copies c ON c.item = k.item
    JOIN titles t ON t.bid = c.bid
    JOIN code_lists shelf ON shelf.kind = 'location' AND shelf.code = c.location::VARCHAR
    JOIN code_lists goal ON goal.kind = 'branch' AND goal.code = k.destination::VARCHAR
    JOIN code_lists home ON home.kind = 'branch' AND home.code = c.owningbranch::VARCHAR
)
SELECT unnest(list_distinct([
           if(b IN ('BR02', 'BR11', 'BR13', 'BR14'), 'SYSTEM', b)
           FOR b IN [transit_from, transit_to, owning]
       ])) AS route, *
FROM described
