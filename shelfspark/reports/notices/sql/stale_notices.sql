WITH unsent AS (
    SELECT item, patronid, noticetype, transdate, count(*) AS notice_rows
    FROM {{unsent_letter_notices}}
    WHERE noticetype <> 'HL' AND item <> '' AND patronid <> ''
    GROUP BY ALL
)
SELECT u.item, u.patronid, noticetype, transdate, min(systemtimestamp) AS returned_at, notice_rows
FROM unsent u
JOIN txlog s ON s.item = u.item AND s.systemtimestamp > u.transdate
WHERE transactiontype IN ('DC', 'DN', 'DS') AND systemtimestamp < '2019-01-07'
GROUP BY ALL
