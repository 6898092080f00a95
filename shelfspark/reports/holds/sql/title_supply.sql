SELECT bid, holds, coalesce(items, 0) AS items, coalesce(ordered, 0) AS on_order,
       holds / greatest(1, coalesce(items, 0) + coalesce(ordered, 0)) AS ratio
FROM {{title_demand}}
