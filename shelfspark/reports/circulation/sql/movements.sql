SELECT *
FROM txlog
WHERE transactiontype IN ('CH', 'DC', 'DN', 'DS') AND item <> '' AND systemtimestamp IS NOT NULL
