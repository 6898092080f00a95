WITH seen AS (
    SELECT stage, circhour, circday, count(DISTINCT (circdate, branch, patronid)) AS visits
    FROM {{desk_checkouts}}, (VALUES (1), (2), (3)) stages(stage)
    WHERE patronid IS NOT NULL AND circdate >= '2018-01-01'
      AND circdate < if(stage = 1, DATE '2018-12-31', DATE '2019-01-07')
      AND (stage = 3 OR loaded_at <= greatest(circdate + 1, DATE '2018-12-31'))
    GROUP BY ALL
), cells AS (
    SELECT stage, circhour, circday, coalesce(visits, 0) AS transactions
    FROM (SELECT * FROM {{hours_of_week}}, (VALUES (1), (2), (3)) stages(stage))
    LEFT JOIN seen USING (stage, circhour, circday)
)
SELECT *, coalesce((transactions - min(transactions) OVER own)
                   / nullif(max(transactions) OVER own - min(transactions) OVER own, 0), 0) AS intensity
FROM cells
WINDOW own AS (PARTITION BY stage)
