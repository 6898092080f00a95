WITH all_holds AS (
    SELECT * FROM holds
), earlier AS (
    WITH holds AS (SELECT * FROM all_holds WHERE transdate < '2018-12-24' OR transdate IS NULL)
    SELECT bid, max(holds) AS old_holds, max(ratio) AS old_ratio FROM {{high_holds}} GROUP BY bid
), later AS (
    WITH holds AS (SELECT * FROM all_holds WHERE transdate < '2019-01-07' OR transdate IS NULL)
    SELECT bid, max(holds) AS new_holds, max(ratio) AS new_ratio FROM {{high_holds}} GROUP BY bid
)
SELECT bid, old_holds, new_holds, old_ratio, new_ratio,
       CASE
           WHEN old_holds IS NULL THEN 'entered'
           WHEN new_holds IS NULL THEN 'left'
           WHEN new_holds > old_holds THEN 'rose'
           ELSE 'same'
       END AS change
FROM earlier
FULL JOIN later USING (bid)
