WITH numbered AS (
    SELECT noticetype, patronid,
           row_number() OVER (PARTITION BY noticetype, patronid
                              ORDER BY noticedate NULLS LAST, item NULLS LAST, noticebranch NULLS LAST
                             ) AS line_no,
           noticedate, item, noticebranch
    FROM {{unsent_letter_notices}}
    WHERE patronid <> ''
)
SELECT *, line_no = 1 AS opens, line_no = count(*) OVER (PARTITION BY noticetype, patronid) AS closes
FROM numbered
