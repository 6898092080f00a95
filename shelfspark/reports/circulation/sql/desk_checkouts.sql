SELECT item, nullif(patronid, '') AS patronid, systemtimestamp, loaded_at, envbranch AS branch,
       systemtimestamp::DATE AS circdate, (dayofweek(systemtimestamp) + 1)::INT AS circday,
       hour(systemtimestamp)::INT AS circhour
FROM txlog
WHERE transactiontype = 'CH' AND systemtimestamp IS NOT NULL AND envbranch NOT IN (2, 11, 13, 14, 42)
