WITH cells AS (
    SELECT column_name, cell, count(*) AS copies
    FROM (SELECT COLUMNS(*)::VARCHAR FROM movies_raw)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL)
SELECT column_name,
       sum(copies)::BIGINT AS row_count,
       sum(if(cell IS NULL, copies, 0))::BIGINT AS null_count,
       sum(if(regexp_full_match(cell, ' *'), copies, 0))::BIGINT AS blank_count,
       count(cell) AS distinct_count,
       max(if(cell IS NULL, 0, copies)) AS top_count,
       max(if(column_name IN ('rating', 'votes'), NULL, length(cell)))::INTEGER AS max_length
FROM cells
GROUP BY column_name
