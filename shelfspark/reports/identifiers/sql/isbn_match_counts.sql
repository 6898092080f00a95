WITH entries AS (
    SELECT row_no, upper(regexp_replace(coalesce(raw_isbn, ''), '[^0-9xX]', '', 'g')) AS isbn
    FROM isbn_probes
)
SELECT row_no, isbn, count(DISTINCT bid) AS matches, min(bid) AS first_bid, max(bid) AS last_bid,
       CASE WHEN isbn <> '' THEN nullif(min(row_no) OVER (PARTITION BY isbn), row_no) END AS repeats_row
FROM entries
LEFT JOIN {{identifier_tags}} ON starts_with(worddata, nullif(isbn, ''))
GROUP BY row_no, isbn
