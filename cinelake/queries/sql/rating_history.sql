WITH reported AS (
    SELECT id, source_file, rating FROM update_rows
    QUALIFY record_no = max(record_no) OVER (PARTITION BY id, source_file)),
marked AS (
    SELECT *, row_number() OVER files = 1 OR rating IS DISTINCT FROM lag(rating) OVER files AS is_new
    FROM reported
    WINDOW files AS (PARTITION BY id ORDER BY source_file)),
numbered AS (
    SELECT *, (count_if(is_new) OVER (PARTITION BY id ORDER BY source_file))::INTEGER AS version
    FROM marked)
SELECT id, version, rating, min(source_file) AS from_file,
       lead(min(source_file)) OVER (PARTITION BY id ORDER BY version) AS to_file,
       count(*) AS exports
FROM numbered
GROUP BY id, version, rating
