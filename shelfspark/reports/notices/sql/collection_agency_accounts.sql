WITH bills AS (
    SELECT patronid, noticedate, amountdebited
    FROM notices
    JOIN patrons USING (patronid)
    WHERE noticetype = 'L1' AND item <> '' AND patronid <> '' AND bty NOT IN (12, 14)
      AND noticedate IS NOT NULL AND amountdebited IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY patronid, item
                               ORDER BY noticedate DESC, amountdebited DESC) = 1
)
SELECT patronid, count(*) AS billed_items,
       (sum(amountdebited)::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2) AS balance,
       max(noticedate)::DATE + 7 AS refer_on
FROM bills
GROUP BY patronid
HAVING sum(amountdebited) >= 7500
