WITH dated AS (
    SELECT bid, make_date(try_cast(publishingdate AS INT), 1, 1) AS pub_date
    FROM titles
    WHERE regexp_full_match(publishingdate, '[1-9][0-9]{3}')
)
SELECT item, bid, branch, status, pub_date, (DATE '2019-01-07' - pub_date) / 365 AS years_old
FROM copies
JOIN dated USING (bid)
WHERE status IN ('C', 'CT', 'H', 'IH') AND years_old >= 10
