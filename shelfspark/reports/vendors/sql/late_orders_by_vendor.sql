WITH late AS (
    SELECT *,
           CASE
               WHEN vendorcode LIKE 'BT%' THEN 'BT'
               WHEN vendorcode LIKE 'MID%' THEN 'MID'
               WHEN vendorcode LIKE 'THP%' THEN 'GAL'
               ELSE nullif(vendorcode, '')
           END AS vendor
    FROM {{priced_lines}}
    WHERE outstanding > 0 AND statusdate < DATE '2019-01-07' - 90
), counted_once AS (
    SELECT *, if(row_number() OVER (PARTITION BY vendor, bid) = 1, coalesce(h.holds, 0), 0) AS waiting
    FROM late
    LEFT JOIN {{hold_counts}} h USING (bid)
)
SELECT vendor, count(*) AS line_count, sum(outstanding)::BIGINT AS outstanding,
       coalesce(sum(encumbered), 0)::DECIMAL(18, 2) AS encumbered, min(statusdate) AS oldest,
       sum(waiting)::BIGINT AS holds
FROM counted_once
GROUP BY vendor
