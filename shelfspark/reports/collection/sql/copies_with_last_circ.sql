SELECT c.*,
       coalesce((SELECT max(systemtimestamp) FROM txlog x
                 WHERE x.item = nullif(c.item, '') AND x.transactiontype = 'CH'), c.statusdate) AS last_circ,
       coalesce(c.cumulativehistory, 0)::BIGINT AS circs,
       DATE '2019-01-07' - c.creationdate::DATE AS days_owned
FROM copies c
