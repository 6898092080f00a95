SELECT n.item, n.patronid, nullif(p.firstname, '') AS firstname,
       nullif(p.middlename, '') AS middlename, nullif(p.lastname, '') AS lastname,
       nullif(p.suffixname, '') AS suffixname, nullif(p.street1, '') AS street1,
       nullif(p.city1, '') AS city1, nullif(p.state1, '') AS state1, nullif(p.zip1, '') AS zip1,
       n.transdate, n.dueornotneededafterdate, n.lastactiondate, n.returndate,
       nullif(h.name, '') AS holding_name, nullif(h.address1, '') AS holding_address1,
       nullif(h.city, '') AS holding_city, nullif(h.zipcode, '') AS holding_zipcode,
       nullif(m.name, '') AS medname, nullif(l.name, '') AS locname, n.amountdebited,
       nullif(n.noticetype, '') AS noticetype, nullif(n.noticeformat, '') AS noticeformat,
       n.noticedeliverytype, nullif(t.title, '') AS title, nullif(t.author, '') AS author,
       nullif(t.callnumber, '') AS callnumber, n.noticedate, nullif(s.name, '') AS sender_name,
       nullif(s.address1, '') AS sender_address1, nullif(s.city, '') AS sender_city,
       nullif(s.zipcode, '') AS sender_zipcode, nullif(s.phone, '') AS sender_phone, n.noticebranch
FROM notices n
JOIN patrons p ON p.patronid = nullif(n.patronid, '') AND p.bty NOT IN (12, 14)
JOIN copies c ON c.item = nullif(n.item, '')
JOIN titles t ON t.bid = c.bid
JOIN code_lists m ON m.kind = 'media' AND m.code = n.media::VARCHAR
JOIN code_lists l ON l.kind = 'location' AND l.code = n.location::VARCHAR
JOIN code_lists h ON h.kind = 'branch' AND h.code = n.holdingbranch::VARCHAR
JOIN code_lists s ON s.kind = 'branch' AND s.code = n.noticebranch::VARCHAR
WHERE n.noticedeliverytype = 'P' AND n.processed = 'N'
