WITH moves AS (
    SELECT * FROM {{movements}}
), loans AS (
    SELECT item, systemtimestamp AS out_at, min(nullif(patronid, '')) AS patronid
    FROM moves
    WHERE transactiontype = 'CH'
    GROUP BY item, systemtimestamp
)
SELECT l.item, l.out_at, l.patronid,
       CASE
           WHEN m.item IS NULL THEN 'open'
           WHEN m.transactiontype = 'CH' THEN 'no_checkin'
           ELSE 'returned'
       END AS outcome,
       CASE WHEN outcome = 'returned' THEN m.systemtimestamp END AS back_at,
       date_diff('microsecond', l.out_at, back_at) / 86400e6 AS days_out
FROM loans l
LEFT JOIN moves m ON m.item = l.item AND m.systemtimestamp > l.out_at
QUALIFY row_number() OVER (PARTITION BY l.item, l.out_at
                           ORDER BY m.systemtimestamp, m.transactiontype = 'CH') = 1
