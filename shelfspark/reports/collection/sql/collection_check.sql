SELECT c.bid, nullif(c.item, '') AS item, nullif(t.author, '') AS author, nullif(t.title, '') AS title,
       nullif(t.publishingdate, '') AS publishingdate, nullif(c.cn, '') AS cn,
       nullif(s.name, '') AS status, c.price, nullif(b.abbrev, '') AS branch,
       nullif(l.name, '') AS location, nullif(m.abbrev, '') AS media, c.circhistory,
       c.cumulativehistory, c.last_circ, coalesce(nullif(t.isbn, ''), nullif(t.upc, '')) AS isbn,
       c.creationdate, c.editdate, c.statusdate, c.inhousecirc,
       CASE
           WHEN circs > 100 THEN 'heavy_use'
           WHEN days_owned > 0 AND circs * 365 > 15 * days_owned THEN 'constant_use'
           WHEN s.name ILIKE '%checked out%' AND DATE '2019-01-07' - make_date(
                    if(regexp_full_match(t.publishingdate, '[0-9]{4}'),
                       try_cast(t.publishingdate AS INT), 2009), 1, 1) > 3650 THEN 'old_and_out'
           WHEN DATE '2019-01-07' - last_circ::DATE <= 1095 AND days_owned > 3650 THEN 'old_but_active'
           WHEN DATE '2019-01-07' - last_circ::DATE > 1095 THEN 'inactive'
           WHEN last_circ IS NULL AND days_owned > 1095 THEN if(circs < 1, 'never_borrowed', 'inactive')
       END AS flag
FROM {{copies_with_last_circ}} c
JOIN titles t ON t.bid = c.bid AND t.bibtype = 0 AND t.acqtype = 0
JOIN code_lists s ON s.kind = 'status' AND s.code = nullif(c.status, '')
JOIN code_lists b ON b.kind = 'branch' AND b.code = c.branch::VARCHAR
JOIN code_lists l ON l.kind = 'location' AND l.code = c.location::VARCHAR
JOIN code_lists m ON m.kind = 'media' AND m.code = c.media::VARCHAR
