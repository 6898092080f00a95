-- All columns of the day's letters but the text.
SELECT list_position(['L1', 'HL', 'O2'], noticetype)::INT AS section, noticetype, patronid,
       count(*) AS item_count,
       string_agg(item, ',' ORDER BY noticedate, item, noticebranch) AS items,
       first(noticebranch ORDER BY noticedate, item, noticebranch) AS noticebranch,
       strftime(min(noticedate), '%B %-d, %Y') AS notice_date, salutation
FROM {{detailed_notices}}
JOIN {{salutations}} USING (patronid)
WHERE noticedate >= '2019-01-04' AND noticetype IN ('L1', 'HL', 'O2')
GROUP BY noticetype, patronid, salutation
