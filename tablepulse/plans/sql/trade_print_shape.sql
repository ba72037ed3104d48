-- Rows, top-level columns and cells of the trade prints.
SELECT CAST(count(*) AS BIGINT) AS row_count,
       CAST(15 AS BIGINT) AS column_count,
       CAST(count(*) * 15 AS BIGINT) AS cell_count
FROM trade_prints
