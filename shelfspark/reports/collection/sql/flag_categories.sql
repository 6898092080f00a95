SELECT branch,
       CASE
           WHEN flag = 'old_and_out' THEN flag
           WHEN regexp_matches(lower(status), 'checked out|hold') THEN 'out_or_on_hold'
           WHEN flag IS NOT NULL THEN flag
           WHEN regexp_matches(lower(status), 'missing|lost|search|claims|billed|found') THEN 'problem'
           ELSE 'none'
       END AS category,
       count(*) AS copies, coalesce(sum(price), 0)::DECIMAL(18, 2) AS total_price
FROM {{collection_check}}
GROUP BY ALL
