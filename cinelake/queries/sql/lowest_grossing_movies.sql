SELECT id, name, year, genre, gross_income, min_gross_income
FROM earning_entries
WHERE gross_income = min_gross_income
