-- Missing cells per trade-print column: NULL; NaN in a double; text reading as NaN.
SELECT 1 AS ordinal, 'print_id' AS column_name, CAST(count(*) FILTER (WHERE print_id IS NULL) AS BIGINT) AS missing_count FROM trade_prints
UNION ALL SELECT 2, 'ticker', CAST(count(*) FILTER (WHERE ticker IS NULL OR (strlen(ticker) <= 64 AND regexp_full_match(ticker, '[ \t\n\x0B\f\r]*[+-]?[Nn][Aa][Nn][ \t\n\x0B\f\r]*'))) AS BIGINT) FROM trade_prints
UNION ALL SELECT 3, 'security_id', CAST(count(*) FILTER (WHERE security_id IS NULL) AS BIGINT) FROM trade_prints
UNION ALL SELECT 4, 'exec_ts', CAST(count(*) FILTER (WHERE exec_ts IS NULL) AS BIGINT) FROM trade_prints
UNION ALL SELECT 5, 'recv_ts', CAST(count(*) FILTER (WHERE recv_ts IS NULL) AS BIGINT) FROM trade_prints
UNION ALL SELECT 6, 'trade_day', CAST(count(*) FILTER (WHERE trade_day IS NULL) AS BIGINT) FROM trade_prints
UNION ALL SELECT 7, 'price', CAST(count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS BIGINT) FROM trade_prints
UNION ALL SELECT 8, 'size', CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) FROM trade_prints
UNION ALL SELECT 9, 'side', CAST(count(*) FILTER (WHERE side IS NULL OR (strlen(side) <= 64 AND regexp_full_match(side, '[ \t\n\x0B\f\r]*[+-]?[Nn][Aa][Nn][ \t\n\x0B\f\r]*'))) AS BIGINT) FROM trade_prints
UNION ALL SELECT 10, 'venue', CAST(count(*) FILTER (WHERE venue IS NULL OR (strlen(venue) <= 64 AND regexp_full_match(venue, '[ \t\n\x0B\f\r]*[+-]?[Nn][Aa][Nn][ \t\n\x0B\f\r]*'))) AS BIGINT) FROM trade_prints
UNION ALL SELECT 11, 'conditions', CAST(count(*) FILTER (WHERE conditions IS NULL) AS BIGINT) FROM trade_prints
UNION ALL SELECT 12, 'odd_lot', CAST(count(*) FILTER (WHERE odd_lot IS NULL) AS BIGINT) FROM trade_prints
UNION ALL SELECT 13, 'notional', CAST(count(*) FILTER (WHERE notional IS NULL) AS BIGINT) FROM trade_prints
UNION ALL SELECT 14, 'venue_meta', CAST(count(*) FILTER (WHERE venue_meta IS NULL) AS BIGINT) FROM trade_prints
UNION ALL SELECT 15, 'raw_flags', CAST(count(*) FILTER (WHERE raw_flags IS NULL) AS BIGINT) FROM trade_prints
