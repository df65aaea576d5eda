SELECT director_name, avg(gross_income) AS avg_gross_income
FROM (
    SELECT unnest(string_split(directors_id, ',')) AS director_id,
           unnest(string_split(directors_name, ',')) AS director_name, gross_income
    FROM clean_rows
    WHERE directors_id IS NOT NULL AND directors_name IS NOT NULL)
WHERE starts_with(director_id, 'nm')
GROUP BY director_id, director_name
ORDER BY avg_gross_income DESC NULLS LAST, director_id, director_name
LIMIT 100
