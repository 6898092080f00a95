WITH last_moves AS (
    SELECT * FROM {{movements}} QUALIFY systemtimestamp = max(systemtimestamp) OVER (PARTITION BY item)
), verdicts AS (
    SELECT item, max(systemtimestamp) AS last_seen,
           if(bool_or(transactiontype = 'CH'), 'out', 'in') AS log_says
    FROM last_moves
    GROUP BY item
)
SELECT item, branch, status, last_seen, log_says
FROM copies
JOIN verdicts USING (item)
WHERE (log_says = 'out' AND status IN ('S', 'ST', 'H', 'HT', 'I', 'IT', 'IH'))
   OR (log_says = 'in' AND status IN ('C', 'CT'))
