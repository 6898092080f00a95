SELECT l.row_no, l.vendor, l.vendor_name, amount_1, amount_2, amount_3, amount_4,
       if(t.vendor IS NULL, l.spent, t.spent) AS spent,
       (list_sum([0, amount_1, amount_2, amount_3, amount_4])
        - coalesce(t.spent, l.spent, 0))::DECIMAL(18, 2) AS balance,
       if(t.vendor IS NULL, l.encumbered, t.encumbered) AS encumbered, '01-07-2019' AS updated_on
FROM vendor_ledger l
LEFT JOIN {{vendor_spending}} t ON t.vendor = l.vendor
