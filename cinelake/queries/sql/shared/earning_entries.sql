SELECT *,
       count(*) OVER same_genre AS genre_rows,
       min(gross_income) OVER same_genre AS min_gross_income,
       max(gross_income) OVER same_genre AS max_gross_income
FROM genre_entries
WHERE gross_income <> 0
WINDOW same_genre AS (PARTITION BY genre)
