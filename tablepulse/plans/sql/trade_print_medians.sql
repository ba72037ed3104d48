-- Exact median of the present values of each numeric trade-print column; NULL for the others.
SELECT 1 AS ordinal, 'print_id' AS column_name, median(CAST(print_id AS DOUBLE)) AS median FROM trade_prints
UNION ALL SELECT 2, 'ticker', CAST(NULL AS DOUBLE)
UNION ALL SELECT 3, 'security_id', median(CAST(security_id AS DOUBLE)) FROM trade_prints
UNION ALL SELECT 4, 'exec_ts', CAST(NULL AS DOUBLE)
UNION ALL SELECT 5, 'recv_ts', CAST(NULL AS DOUBLE)
UNION ALL SELECT 6, 'trade_day', CAST(NULL AS DOUBLE)
UNION ALL SELECT 7, 'price', median(price) FILTER (WHERE NOT isnan(price)) FROM trade_prints
UNION ALL SELECT 8, 'size', median(CAST(size AS DOUBLE)) FROM trade_prints
UNION ALL SELECT 9, 'side', CAST(NULL AS DOUBLE)
UNION ALL SELECT 10, 'venue', CAST(NULL AS DOUBLE)
UNION ALL SELECT 11, 'conditions', CAST(NULL AS DOUBLE)
UNION ALL SELECT 12, 'odd_lot', CAST(NULL AS DOUBLE)
UNION ALL SELECT 13, 'notional', median(CAST(notional AS DOUBLE)) FROM trade_prints
UNION ALL SELECT 14, 'venue_meta', CAST(NULL AS DOUBLE)
UNION ALL SELECT 15, 'raw_flags', CAST(NULL AS DOUBLE)
