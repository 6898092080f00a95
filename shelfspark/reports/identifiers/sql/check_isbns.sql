SELECT row_no, isbn, first_bid AS bid, coalesce('BID ' || first_bid, '') AS label
FROM {{isbn_match_counts}}
