SELECT *,
       CASE WHEN status IN ('O', 'N') THEN price::DECIMAL(28, 2) * copycount END AS encumbered,
       CASE WHEN status NOT IN ('O', 'N', '') THEN cost::DECIMAL(28, 2) * copycount END AS spent,
       CASE WHEN status IN ('O', 'N') THEN copycount::BIGINT - unitsreceivedcount END AS outstanding
FROM order_lines
