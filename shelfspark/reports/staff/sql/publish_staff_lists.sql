WITH routes AS (
    SELECT unnest(['BR01', 'BR03', 'BR04', 'BR05', 'BR06', 'BR07', 'BR08', 'BR09', 'BR10', 'BR12',
                   'SYSTEM']) AS route
), records AS (
    SELECT route AS list_name, 1 AS part, locname AS section, cn, NULL::DOUBLE AS ratio,
           [item, title, cn, locname, strftime(transit_date, '%m/%d/%Y'), transit_from, transit_to,
            owning, patronid] AS cells
    FROM {{long_in_transit}} SEMI JOIN routes USING (route)
    UNION ALL
    SELECT route, 0, NULL, NULL, NULL,
           ['Item', 'Title', 'Call Number', 'Location', 'Transit Date', 'Transit From', 'Transit To',
            'Owning', 'On Hold?']
    FROM routes
    UNION ALL
    SELECT 'high_holds', 1, format, NULL, ratio,
           [bid::TEXT, author, title, isbn, format, holds::TEXT, items::TEXT, on_order::TEXT,
            round(ratio)::BIGINT::TEXT]
    FROM {{high_holds}}
    UNION ALL
    SELECT 'high_holds', 0, NULL, NULL, NULL,
           ['BID', 'Author', 'Title', 'ISBN', 'Format', 'Holds', 'Items', 'On Order', 'Ratio']
), written AS (
    SELECT *, [nullif(cell, '') FOR cell IN cells] AS texts FROM records
)
SELECT list_name,
       row_number() OVER (PARTITION BY list_name
                          ORDER BY part, nullif(section, ''), nullif(cn, ''), ratio, texts) AS row_no,
       texts[1] AS cell_1, texts[2] AS cell_2, texts[3] AS cell_3, texts[4] AS cell_4,
       texts[5] AS cell_5, texts[6] AS cell_6, texts[7] AS cell_7, texts[8] AS cell_8,
       texts[9] AS cell_9
FROM written
