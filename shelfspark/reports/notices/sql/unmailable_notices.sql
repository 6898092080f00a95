WITH codes AS (
    SELECT kind || ' ' || code AS listed FROM code_lists
)
SELECT n.noticetype, n.patronid, n.item, n.noticedate,
       CASE
           WHEN p.patronid IS NULL THEN 'unknown patron'
           WHEN c.item IS NULL THEN 'unknown copy'
           WHEN t.bid IS NULL THEN 'unknown title'
           WHEN ('media ' || n.media IN (FROM codes)) IS NOT true THEN 'unknown media'
           WHEN ('location ' || n.location IN (FROM codes)) IS NOT true THEN 'unknown location'
           WHEN ('branch ' || n.holdingbranch IN (FROM codes)) IS NOT true THEN 'unknown holdingbranch'
           WHEN ('branch ' || n.noticebranch IN (FROM codes)) IS NOT true THEN 'unknown noticebranch'
           WHEN p.bty IS NULL THEN 'no borrower type'
           WHEN coalesce(p.street1, '') = '' THEN 'no street1'
           WHEN coalesce(p.city1, '') = '' THEN 'no city1'
           WHEN coalesce(p.zip1, '') = '' THEN 'no zip1'
       END AS reason
FROM {{unsent_letter_notices}} n
LEFT JOIN patrons p ON p.patronid = nullif(n.patronid, '')
LEFT JOIN copies c ON c.item = nullif(n.item, '')
LEFT JOIN titles t ON t.bid = c.bid
WHERE reason IS NOT NULL AND coalesce(p.bty, 0) NOT IN (12, 14)
