SELECT noticedate::DATE + CASE dayname(noticedate) WHEN 'Friday' THEN 3 WHEN 'Saturday' THEN 2 ELSE 1 END
           AS run_date,
       noticetype, patronid, count(*) AS item_count,
       (coalesce(sum(amountdebited), 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2) AS amount
FROM {{unsent_letter_notices}}
JOIN patrons USING (patronid)
WHERE noticedate IS NOT NULL AND patronid <> '' AND bty NOT IN (12, 14)
GROUP BY ALL
