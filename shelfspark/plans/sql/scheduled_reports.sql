SELECT 'circ_trends' AS job, 1 AS attempt, count(*) AS row_count FROM {{circ_trends}}
UNION ALL SELECT 'notice_letters', 1, count(*) FROM {{letter_summaries}}
UNION ALL SELECT 'monitor_alerts', 1, count(*) FROM {{monitor_alerts}}
UNION ALL SELECT 'long_in_transit', 1, count(*) FROM {{long_in_transit}}
UNION ALL SELECT 'high_holds', 2, count(*) FROM {{high_holds}}
UNION ALL SELECT 'refresh_ledger', 2, count(*) FROM {{refresh_ledger}}
UNION ALL SELECT 'check_isbns', 2, count(*) FROM isbn_probes
UNION ALL SELECT 'collection_check', 2, count(*) FROM {{collection_check}}
