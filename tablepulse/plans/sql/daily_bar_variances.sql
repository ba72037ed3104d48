-- Sample variance of the present values of each numeric daily-bar column; NULL for the others.
SELECT 1 AS ordinal, 'ticker' AS column_name, CAST(NULL AS DOUBLE) AS variance
UNION ALL SELECT 2, 'trade_date', CAST(NULL AS DOUBLE)
UNION ALL SELECT 3, 'open_price', var_samp(open_price) FILTER (WHERE NOT isnan(open_price)) FROM daily_bars
UNION ALL SELECT 4, 'high_price', var_samp(high_price) FILTER (WHERE NOT isnan(high_price)) FROM daily_bars
UNION ALL SELECT 5, 'low_price', var_samp(low_price) FILTER (WHERE NOT isnan(low_price)) FROM daily_bars
UNION ALL SELECT 6, 'close_price', var_samp(close_price) FILTER (WHERE NOT isnan(close_price)) FROM daily_bars
UNION ALL SELECT 7, 'volume', var_samp(CAST(volume AS DOUBLE)) FROM daily_bars
UNION ALL SELECT 8, 'adj_close', CAST(NULL AS DOUBLE)
UNION ALL SELECT 9, 'vwap', var_samp(CAST(vwap AS DOUBLE)) FILTER (WHERE NOT isnan(vwap)) FROM daily_bars
UNION ALL SELECT 10, 'loaded_at', CAST(NULL AS DOUBLE)
UNION ALL SELECT 11, 'source_file', CAST(NULL AS DOUBLE)
