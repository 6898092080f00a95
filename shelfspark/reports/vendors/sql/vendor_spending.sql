SELECT vendor, coalesce(sum(encumbered), 0)::DECIMAL(18, 2) AS encumbered,
       coalesce(sum(spent), 0)::DECIMAL(18, 2) AS spent
FROM {{vendor_code_totals}}
WHERE coalesce(encumbered, spent) IS NOT NULL
GROUP BY vendor
