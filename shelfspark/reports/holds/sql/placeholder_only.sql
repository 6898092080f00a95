WITH lone_placeholders AS (
    SELECT bid
    FROM copies
    QUALIFY count(*) OVER (PARTITION BY bid) = 1 AND item LIKE 'B%' AND status IN ('R', 'RC', 'RF')
)
SELECT bid, sum(unitsreceivedcount)::BIGINT AS pending
FROM {{received_lines}}
WHERE bid IN (SELECT bid FROM lone_placeholders)
GROUP BY bid
