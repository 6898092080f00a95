WITH delayed AS (
    SELECT bid, count(*) AS stuck, min(statusdate) AS stuck_since
    FROM {{holdable_copies}}
    WHERE status IN ('I', 'IT', 'IH') AND statusdate < '2019-01-02'
    GROUP BY bid
)
SELECT bid, holds, items, stuck, stuck_since, holds / items AS listed_ratio,
       holds / greatest(1, items - stuck) AS real_ratio
FROM delayed
JOIN {{hold_counts}} USING (bid)
JOIN {{holdable_counts}} USING (bid)
