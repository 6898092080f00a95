SELECT v.vendorcode, v.vendor, count(l.vendorcode) AS line_count,
       sum(l.encumbered)::DECIMAL(18, 2) AS encumbered, sum(l.spent)::DECIMAL(18, 2) AS spent
FROM {{vendor_families}} v
LEFT JOIN {{priced_lines}} l ON l.vendorcode = v.vendorcode AND l.fund LIKE '2018%'
GROUP BY v.vendorcode, v.vendor
