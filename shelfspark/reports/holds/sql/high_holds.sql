WITH quantities AS (
    SELECT d.bid, author, title, isbn, format, holds, coalesce(items, 0) AS items,
           coalesce(ordered, 0) AS ordered, coalesce(w.copycount, 0)::BIGINT AS pending
    FROM {{title_demand}} d
    LEFT JOIN {{received_not_linked}} w ON w.bid = d.bid
), short AS (
    SELECT *, if(ordered <> 0, ordered, pending) AS on_order
    FROM quantities
    WHERE holds > 4 * greatest(1, items + ordered + pending)
), rated AS (
    SELECT *, holds / coalesce(nullif(items + on_order, 0), 1) AS ratio FROM short
)
SELECT bid, author, title, isbn, format, holds, items, on_order, ratio
FROM rated
WHERE format IS NULL
   OR ratio >= CASE
          WHEN format ILIKE '%dvd%' OR format ILIKE '%blu%' THEN 10
          WHEN format ILIKE '%book' OR format ILIKE '%large%' THEN 4
          WHEN format ILIKE '%music%' THEN 5
          WHEN format ILIKE '%cd%' OR format ILIKE '%playaway%' THEN 6
      END
