WITH monthly AS (
    SELECT vendor, date_trunc('month', statusdate)::DATE AS month, sum(spent)::DECIMAL(18, 2) AS spent
    FROM {{priced_lines}}
    JOIN {{vendor_families}} USING (vendorcode)
    WHERE fund LIKE '2018%' AND spent IS NOT NULL AND statusdate IS NOT NULL
    GROUP BY ALL
), accumulated AS (
    SELECT *, (sum(spent) OVER (PARTITION BY vendor ORDER BY month))::DECIMAL(18, 2) AS spent_to_date
    FROM monthly
)
SELECT a.*, (budget - spent_to_date)::DECIMAL(18, 2) AS remaining
FROM accumulated a
LEFT JOIN {{vendor_budgets}} USING (vendor)
