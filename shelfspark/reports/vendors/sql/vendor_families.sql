SELECT code AS vendorcode,
       CASE
           WHEN code LIKE 'BT%' THEN 'BT'
           WHEN code LIKE 'MID%' THEN 'MID'
           WHEN code LIKE 'THP%' THEN 'GAL'
           ELSE code
       END AS vendor
FROM code_lists
WHERE kind = 'vendor'
