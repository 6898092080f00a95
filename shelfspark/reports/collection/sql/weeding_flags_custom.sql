SELECT item, last_circ::DATE AS last_circ, creationdate::DATE AS created,
       CASE
           WHEN days_owned > 0 AND circs * 365 > 25 * days_owned THEN 'constant_use'
           WHEN DATE '2019-01-07' - last_circ::DATE <= 547.5 AND days_owned > 1825 THEN 'old_but_active'
           WHEN DATE '2019-01-07' - last_circ::DATE > 547.5 THEN 'inactive'
           WHEN last_circ IS NULL AND days_owned > 547.5 THEN if(circs < 1, 'never_borrowed', 'inactive')
       END AS flag
FROM {{copies_with_last_circ}}
