SELECT person_id,
       first(person_name ORDER BY uses DESC, person_name) FILTER (person_name <> '') AS person_name,
       count(DISTINCT nullif(person_name, '')) AS spellings,
       count(DISTINCT id) FILTER (role = 'director') AS directed,
       count(DISTINCT id) FILTER (role = 'star') AS starred
FROM (SELECT *, count(*) OVER (PARTITION BY person_id, person_name) AS uses FROM movie_people)
GROUP BY person_id
