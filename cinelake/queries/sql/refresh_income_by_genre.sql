-- Read raw_rows from catalog_upsert.
SELECT genre, count(*) AS entries, count(gross_income) AS with_income,
       avg(gross_income) AS avg_gross_income
FROM genre_entries
GROUP BY genre
