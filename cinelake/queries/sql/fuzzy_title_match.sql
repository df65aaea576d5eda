-- DuckDB's levenshtein counts bytes, so it only preselects; the edit itself is tried at each place.
SELECT movie_id, id AS catalog_id, (f.text <> c.text)::INTEGER AS edits,
       f.first_year - c.first_year AS year_gap
FROM (SELECT * FROM feed_titles ANTI JOIN catalog_titles USING (text, first_year)) f
JOIN catalog_titles c ON c.first_year BETWEEN f.first_year - 1 AND f.first_year + 1
WHERE CASE WHEN abs(length(f.text) - length(c.text)) > 1 THEN false
           WHEN levenshtein(f.text, c.text) > 4 THEN false
           ELSE list_bool_or([
               left(f.text, i) = left(c.text, i)
               AND (substr(f.text, i + 2) = substr(c.text, i + 2)
                    OR substr(f.text, i + 1) = substr(c.text, i + 2)
                    OR substr(f.text, i + 2) = substr(c.text, i + 1))
               FOR i IN range(length(f.text) + 1)]) END
