SELECT vendor, coalesce(b.ledger_rows, 0) AS ledger_rows, budget,
       (encumbered + spent)::DECIMAL(18, 2) AS committed,
       CASE
           WHEN b.ledger_rows IS NULL THEN 'not_in_ledger'
           WHEN b.ledger_rows > 1 THEN 'listed_twice'
           WHEN spent IS NULL THEN 'no_orders'
           WHEN encumbered + spent > budget THEN 'over_budget'
           ELSE 'ok'
       END AS finding
FROM {{vendor_budgets}} b
FULL JOIN {{vendor_spending}} USING (vendor)
