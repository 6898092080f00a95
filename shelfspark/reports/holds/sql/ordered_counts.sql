SELECT bid, sum(outstanding)::BIGINT AS ordered FROM {{open_orders}} GROUP BY bid
