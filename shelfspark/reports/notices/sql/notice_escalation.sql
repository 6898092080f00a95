WITH warned AS (
    SELECT item, patronid, transdate, noticedate,
           coalesce(nullif(noticedeliverytype, ''), 'unknown') AS delivery
    FROM notices
    WHERE noticetype = 'O2' AND item <> '' AND patronid <> ''
      AND transdate IS NOT NULL AND noticedate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item, patronid, transdate ORDER BY noticedate, delivery) = 1
), followed AS (
    SELECT *, (SELECT min(b.noticedate) FROM notices b
               WHERE b.noticetype = 'L1' AND b.item = w.item AND b.patronid = w.patronid
                 AND b.transdate = w.transdate AND b.noticedate > w.noticedate) AS billed_at
    FROM warned w
)
SELECT date_trunc('month', noticedate)::DATE AS month, delivery, count(*) AS loans,
       count(billed_at) AS billed, count(billed_at) / count(*) AS billed_share,
       avg(date_diff('microsecond', noticedate, billed_at) / 86400e6) AS mean_days
FROM followed
GROUP BY ALL
