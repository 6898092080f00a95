WITH listed AS (
    SELECT l.*, c.price,
           row_number() OVER (PARTITION BY transit_from, transit_to, item) = 1 AS is_first
    FROM {{long_in_transit}} l
    JOIN copies c USING (item)
)
SELECT transit_from, transit_to, count(DISTINCT item) AS items, count(DISTINCT patronid) AS patrons,
       coalesce(sum(price) FILTER (is_first), 0)::DECIMAL(18, 2) AS total_price,
       min(transit_date) AS oldest
FROM listed
GROUP BY transit_from, transit_to
