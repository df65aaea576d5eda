-- In a list, null counts as a value.
SELECT id, count(*) AS row_count, count(DISTINCT r) AS versions,
       concat_ws(',',
           if(count(DISTINCT [name]) > 1, 'name', NULL),
           if(count(DISTINCT [year]) > 1, 'year', NULL),
           if(count(DISTINCT [rating]) > 1, 'rating', NULL),
           if(count(DISTINCT [certificate]) > 1, 'certificate', NULL),
           if(count(DISTINCT [duration]) > 1, 'duration', NULL),
           if(count(DISTINCT [genre]) > 1, 'genre', NULL),
           if(count(DISTINCT [votes]) > 1, 'votes', NULL),
           if(count(DISTINCT [gross_income]) > 1, 'gross_income', NULL),
           if(count(DISTINCT [directors_id]) > 1, 'directors_id', NULL),
           if(count(DISTINCT [directors_name]) > 1, 'directors_name', NULL),
           if(count(DISTINCT [stars_id]) > 1, 'stars_id', NULL),
           if(count(DISTINCT [stars_name]) > 1, 'stars_name', NULL),
           if(count(DISTINCT [description]) > 1, 'description', NULL)) AS differing_columns
FROM movies_raw r
WHERE starts_with(id, 'tt')
GROUP BY id
HAVING count(*) > 1
