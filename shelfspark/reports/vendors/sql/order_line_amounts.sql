SELECT bid, vendorcode, fund, status, encumbered::DECIMAL(18, 2) AS encumbered,
       spent::DECIMAL(18, 2) AS spent, outstanding
FROM {{priced_lines}}
