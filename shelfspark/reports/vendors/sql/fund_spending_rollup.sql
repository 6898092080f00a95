WITH lines AS (
    SELECT if(regexp_matches(fund, '^[0-9]{4}'), fund[:4], 'other') AS y,
           coalesce(nullif(fund, ''), 'none') AS f, outstanding, encumbered, spent
    FROM {{priced_lines}}
)
SELECT (grouping(y) + grouping(f))::INT AS level, coalesce(y, '*') AS fund_year,
       coalesce(f, '*') AS fund, count(*) AS line_count,
       coalesce(sum(outstanding), 0)::BIGINT AS outstanding,
       coalesce(sum(encumbered), 0)::DECIMAL(18, 2) AS encumbered,
       coalesce(sum(spent), 0)::DECIMAL(18, 2) AS spent
FROM lines
GROUP BY ROLLUP (y, f)
