WITH areas AS (
    SELECT branch, location, count(*) AS copies, coalesce(sum(circhistory), 0)::BIGINT AS circs
    FROM copies
    WHERE branch IS NOT NULL AND location IS NOT NULL
    GROUP BY branch, location
), branches AS (
    SELECT branch, sum(copies) AS all_copies, sum(circs) AS all_circs FROM areas GROUP BY branch
)
SELECT branch, location, copies, circs, circs / (4 * copies) AS turnover,
       CASE
           WHEN 4 * circs * all_copies > 5 * all_circs * copies THEN 'understocked'
           WHEN 4 * circs * all_copies < 3 * all_circs * copies THEN 'overstocked'
           ELSE 'balanced'
       END AS stock_level,
       CASE WHEN circs >= 4 * copies THEN 'high' WHEN 5 * circs < 12 * copies THEN 'low' END AS turnover_band,
       CASE stock_level WHEN 'understocked' THEN 'high' WHEN 'overstocked' THEN 'low' END AS stock_band
FROM areas
JOIN branches USING (branch)
