SELECT t.bid, nullif(t.author, '') AS author, nullif(t.title, '') AS title,
       nullif(t.isbn, '') AS isbn, nullif(f.name, '') AS format, h.holds, c.items, o.ordered
FROM titles t
JOIN {{hold_counts}} h ON h.bid = t.bid
LEFT JOIN {{holdable_counts}} c ON c.bid = t.bid
LEFT JOIN {{ordered_counts}} o ON o.bid = t.bid
LEFT JOIN code_lists f ON f.kind = 'format' AND f.code = t.format::VARCHAR
