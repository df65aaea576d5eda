SELECT genre, avg(gross_income) AS avg_gross_income
FROM genre_entries
GROUP BY genre
ORDER BY avg_gross_income DESC NULLS LAST, genre
