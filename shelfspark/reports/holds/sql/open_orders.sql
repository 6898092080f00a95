SELECT bid, vendorcode, fund, status, statusdate, copycount::BIGINT - unitsreceivedcount AS outstanding
FROM order_lines
WHERE status IN ('N', 'O', 'O$', 'R', 'RC', 'RF', 'RG', 'RI', 'RN', 'RP')
  AND fund NOT IN ('', '2017ALL')
