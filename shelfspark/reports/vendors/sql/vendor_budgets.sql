SELECT vendor, count(*) AS ledger_rows,
       sum(list_sum([0, amount_1, amount_2, amount_3, amount_4]))::DECIMAL(18, 2) AS budget
FROM vendor_ledger
WHERE vendor <> ''
GROUP BY vendor
