SELECT star_id, star_name, count(*) AS credits, avg(gross_income) AS avg_gross_income
FROM (
    SELECT unnest(string_split(replace(stars_id, ' ', ''), ',')) AS star_id,
           unnest(string_split(replace(stars_name, ' ', ''), ',')) AS star_name, gross_income
    FROM clean_rows
    WHERE stars_id IS NOT NULL AND stars_name IS NOT NULL)
WHERE starts_with(star_id, 'nm')
GROUP BY star_id, star_name
ORDER BY avg_gross_income DESC NULLS LAST, star_id, star_name
LIMIT 100
