WITH stock AS (
    SELECT item, bid, creationdate FROM {{holdable_copies}} WHERE bid IS NOT NULL
), loans AS (
    SELECT bid, item, out_at,
           coalesce(back_at, lead(out_at) OVER (PARTITION BY item ORDER BY out_at), 'infinity') AS until
    FROM {{loan_history}} JOIN stock USING (item)
), ownership AS (
    SELECT s.bid, if(creationdate IS NULL, '-infinity', least(creationdate, min(out_at))) AS since
    FROM stock s LEFT JOIN loans USING (item)
    GROUP BY s.bid, item, creationdate
), instants AS (
    SELECT bid, TIMESTAMP '2018-01-01' AS instant FROM stock
    UNION SELECT bid, out_at FROM loans
    UNION SELECT bid, until FROM loans
    UNION SELECT bid, since FROM ownership
), states AS (
    SELECT bid, instant,
           lead(instant, 1, TIMESTAMP '2019-01-07') OVER (PARTITION BY bid ORDER BY instant) AS next,
           (SELECT count(*) FROM loans l
            WHERE l.bid = i.bid AND out_at <= instant AND instant < until) AS lent,
           (SELECT count(*) FROM ownership o WHERE o.bid = i.bid AND since <= instant) AS owned
    FROM instants i
    WHERE instant >= '2018-01-01' AND instant < '2019-01-07'
)
SELECT bid, items, max(lent) AS peak_out,
       first(instant ORDER BY lent DESC, instant) FILTER (lent > 0) AS peak_at,
       items - max(lent) AS spare,
       coalesce(sum(date_diff('microsecond', instant, next)) FILTER (lent > 0 AND lent = owned), 0)
           / 86400e6 AS all_out_days
FROM states JOIN (SELECT bid, count(*) AS items FROM stock GROUP BY bid) USING (bid)
GROUP BY bid, items
