WITH targets AS (
    SELECT bid, holds, coalesce(items, 0) + greatest(coalesce(ordered, 0), 0) AS supply,
           CASE
               WHEN format ILIKE '%dvd%' OR format ILIKE '%blu%' THEN 10
               WHEN format ILIKE '%book' OR format ILIKE '%large%' THEN 4
               WHEN format ILIKE '%music%' THEN 5
               WHEN format ILIKE '%cd%' OR format ILIKE '%playaway%' THEN 6
               ELSE 4
           END AS target
    FROM {{title_demand}}
), needs AS (
    SELECT *, (holds + target - 1) // target - supply AS to_buy FROM targets
), prices AS (
    SELECT bid, price AS unit_price
    FROM order_lines
    WHERE statusdate IS NOT NULL AND price > 0
    QUALIFY row_number() OVER (PARTITION BY bid ORDER BY statusdate DESC, price DESC) = 1
)
SELECT bid, holds, supply, target, to_buy, unit_price, (to_buy * unit_price)::DECIMAL(18, 2) AS cost
FROM needs
LEFT JOIN prices USING (bid)
WHERE to_buy > 0
