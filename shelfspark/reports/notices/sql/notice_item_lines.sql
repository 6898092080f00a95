SELECT noticetype, nullif(patronid, '') AS patronid, n.item,
       concat_ws(' - ', nullif(title, ''), nullif(author, '')) AS title_line,
       concat_ws(' ', nullif(callnumber, ''),
                 CASE WHEN noticetype <> 'HL' THEN '(' || n.item || ')' END) AS call_line,
       strftime(dueornotneededafterdate, '%A, %B %-d, %Y') AS date_text,
       CASE WHEN noticetype = 'L1' THEN '$' || (amountdebited::DECIMAL(30, 0) * 0.01) END AS cost_text,
       CASE WHEN noticetype = 'HL' THEN nullif(b.name, '') END AS pickup
FROM {{unsent_letter_notices}} n
JOIN copies c ON c.item = nullif(n.item, '')
JOIN titles t ON t.bid = c.bid
LEFT JOIN code_lists b ON b.kind = 'branch' AND b.code = n.noticebranch::VARCHAR
