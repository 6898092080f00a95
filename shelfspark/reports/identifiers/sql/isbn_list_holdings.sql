SELECT row_no, isbn, bid, coalesce(holds, 0) AS holds, coalesce(items, 0) AS items,
       coalesce(ordered, 0) AS on_order
FROM {{check_isbns}}
LEFT JOIN {{hold_counts}} USING (bid)
LEFT JOIN {{holdable_counts}} USING (bid)
LEFT JOIN {{ordered_counts}} USING (bid)
WHERE bid IS NOT NULL
