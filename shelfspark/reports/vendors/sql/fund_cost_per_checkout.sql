WITH title_use AS (
    SELECT bid, count(DISTINCT (item, systemtimestamp)) AS loans
    FROM copies JOIN txlog USING (item)
    WHERE transactiontype = 'CH' AND systemtimestamp IS NOT NULL AND creationdate >= '2018-01-01'
    GROUP BY bid
), lines AS (
    SELECT fund, format, bid, copycount, cost * copycount AS amount,
           coalesce(loans, 0) * copycount / sum(copycount) OVER (PARTITION BY bid) AS share
    FROM order_lines JOIN titles USING (bid) LEFT JOIN title_use USING (bid)
    WHERE fund ^@ '2018' AND status IN ('R', 'RC', 'RF') AND cost IS NOT NULL AND copycount > 0
)
SELECT fund, format, count(DISTINCT bid) AS titles, sum(copycount)::BIGINT AS copies,
       sum(amount)::DECIMAL(18, 2) AS spent, sum(share) AS checkouts,
       sum(amount) / nullif(sum(share), 0) AS cost_per_checkout,
       sum(if(share = 0, amount, 0))::DECIMAL(18, 2) AS unused_spent
FROM lines
GROUP BY fund, format
