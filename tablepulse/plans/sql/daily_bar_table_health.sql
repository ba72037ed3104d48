-- The seven health figures of the daily bars, key (trade_date, open_price).
WITH counts AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE ticker IS NULL OR (strlen(ticker) <= 64 AND regexp_full_match(ticker, '[ \t\n\x0B\f\r]*[+-]?[Nn][Aa][Nn][ \t\n\x0B\f\r]*'))) AS m1,
    count(*) FILTER (WHERE trade_date IS NULL OR (strlen(trade_date) <= 64 AND regexp_full_match(trade_date, '[ \t\n\x0B\f\r]*[+-]?[Nn][Aa][Nn][ \t\n\x0B\f\r]*'))) AS m2,
    count(*) FILTER (WHERE open_price IS NULL OR isnan(open_price)) AS m3,
    count(*) FILTER (WHERE high_price IS NULL OR isnan(high_price)) AS m4,
    count(*) FILTER (WHERE low_price IS NULL OR isnan(low_price)) AS m5,
    count(*) FILTER (WHERE close_price IS NULL OR isnan(close_price)) AS m6,
    count(*) FILTER (WHERE volume IS NULL) AS m7,
    count(*) FILTER (WHERE adj_close IS NULL OR (strlen(adj_close) <= 64 AND regexp_full_match(adj_close, '[ \t\n\x0B\f\r]*[+-]?[Nn][Aa][Nn][ \t\n\x0B\f\r]*'))) AS m8,
    count(*) FILTER (WHERE vwap IS NULL OR isnan(vwap)) AS m9,
    count(*) FILTER (WHERE loaded_at IS NULL) AS m10,
    count(*) FILTER (WHERE source_file IS NULL OR (strlen(source_file) <= 64 AND regexp_full_match(source_file, '[ \t\n\x0B\f\r]*[+-]?[Nn][Aa][Nn][ \t\n\x0B\f\r]*'))) AS m11
  FROM daily_bars
),
records AS (
  SELECT count(*) AS d FROM (
    SELECT DISTINCT ticker, high_price, low_price, close_price, volume, adj_close, vwap, loaded_at, source_file
    FROM daily_bars
  )
),
parts AS (
  SELECT n, d,
    11 * n - (m1 + m2 + m3 + m4 + m5 + m6 + m7 + m8 + m9 + m10 + m11) AS present,
    CAST(m1 = n AS INT) + CAST(m2 = n AS INT) + CAST(m3 = n AS INT) + CAST(m4 = n AS INT)
      + CAST(m5 = n AS INT) + CAST(m6 = n AS INT) + CAST(m7 = n AS INT) + CAST(m8 = n AS INT)
      + CAST(m9 = n AS INT) + CAST(m10 = n AS INT) + CAST(m11 = n AS INT) AS e
  FROM counts, records
)
SELECT CAST(11 AS BIGINT) AS column_count,
       CAST(n AS BIGINT) AS row_count,
       CAST(e AS BIGINT) AS empty_column_count,
       100.0 * present / NULLIF(n * 11, 0) AS completeness_pct,
       100.0 * present / NULLIF(n * (11 - e), 0) AS completeness_excl_empty_pct,
       100.0 * d / NULLIF(n, 0) AS uniqueness_pct,
       (100.0 * present / NULLIF(n * 11, 0) + 100.0 * d / NULLIF(n, 0)) / 2 AS health_score
FROM parts
