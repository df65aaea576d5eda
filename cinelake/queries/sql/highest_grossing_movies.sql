SELECT id, name, year, genre, gross_income, max_gross_income
FROM earning_entries
WHERE gross_income = max_gross_income
