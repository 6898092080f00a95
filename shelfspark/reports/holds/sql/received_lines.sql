SELECT *
FROM order_lines
WHERE status IN ('R', 'RC', 'RF') AND destination NOT IN ('', 'BGL-RS', 'WVL-RS')
