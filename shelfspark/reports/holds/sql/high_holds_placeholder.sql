SELECT bid, author, title, isbn, format, holds, items,
       coalesce(nullif(ordered, 0), pending) AS on_order
FROM {{title_demand}}
LEFT JOIN {{placeholder_only}} USING (bid)
WHERE holds > 4 * greatest(1, coalesce(items, 0) + coalesce(ordered, 0) + coalesce(pending, 0))
