SELECT id, genre, gross_income, genre_rows, min_gross_income, max_gross_income,
       (gross_income - min_gross_income) / nullif(max_gross_income - min_gross_income, 0)
           AS range_position
FROM earning_entries
