-- Every copy that a title could get is a claim; the budget pays for the most pressing claims.
WITH demand AS (
    SELECT bid, holds, items FROM {{title_supply}}
), claims AS (
    SELECT *, unnest(range(holds // 4 + 1)) AS earlier_claims FROM demand
), ranked AS (
    SELECT *, row_number() OVER (
               ORDER BY holds / greatest(1, items + earlier_claims) DESC, bid) AS place
    FROM claims
    WHERE holds > 4 * greatest(1, items + earlier_claims)
)
SELECT bid, holds, items, count(*) AS added, holds / (items + count(*)) AS ratio_after
FROM ranked
WHERE place <= (SELECT sum(holds) // 20 FROM demand)
GROUP BY bid, holds, items
