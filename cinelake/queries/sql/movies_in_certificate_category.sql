SELECT certificate, count(*) AS "count"
FROM clean_rows
-- The age certificates that are reported on.
WHERE certificate IN (
    'TV-14', 'TV-G', 'TV-PG', 'Not Rated', 'TV-MA', 'TV-Y', 'TV-Y7', 'R', 'PG', 'Approved',
    'PG-13', 'TV-Y7-FV', 'Unrated', 'T', 'Passed', 'E10+', 'E', 'G', 'M', 'K-A', 'GP', '12', 'X',
    'PG-12', 'TV-13', 'MA-13', 'AO', 'NC-17', 'R-12', 'MA-17', 'M/PG', 'R-15', 'Open', 'EC', 'GA',
    'Banned', 'R-18', 'CE')
GROUP BY certificate
ORDER BY "count" DESC, certificate
