SELECT *
FROM copies
WHERE media NOT IN (42, 43)
  AND owningbranch NOT IN (2, 11)
  AND (status IN ('C', 'CT', 'H', 'HT', 'I', 'IT', 'IH', 'S', 'ST')
       OR (status = 'SP' AND owningbranch <> 13))
