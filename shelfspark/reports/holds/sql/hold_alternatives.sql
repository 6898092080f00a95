WITH readers AS (
    SELECT DISTINCT bid, patronid
    FROM txlog JOIN copies USING (item) JOIN titles USING (bid) JOIN patrons USING (patronid)
    WHERE transactiontype = 'CH' AND item <> '' AND patronid <> '' AND bty NOT IN (12, 14)
), available AS (
    SELECT bid AS other_bid, patronid, count(*) OVER (PARTITION BY bid) AS other_readers
    FROM readers ANTI JOIN {{hold_counts}} USING (bid)
    WHERE bid IN (SELECT bid FROM {{holdable_copies}} WHERE status IN ('S', 'ST'))
)
SELECT bid,
       (row_number() OVER (PARTITION BY bid ORDER BY count(*) DESC, other_readers, other_bid))::INT AS place,
       other_bid, count(*) AS shared_readers, other_readers
FROM readers SEMI JOIN {{hold_counts}} USING (bid)
JOIN available USING (patronid)
GROUP BY bid, other_bid, other_readers
HAVING count(*) >= 2
QUALIFY place <= 5
