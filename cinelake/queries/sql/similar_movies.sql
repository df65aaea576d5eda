WITH sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS people FROM team_members),
pairs AS (
    SELECT a.id, b.id AS similar_id, count(*)::INTEGER AS shared_people,
           count(*) / (a.people + b.people - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.person_id = b.person_id AND a.id <> b.id
    GROUP BY a.id, b.id, a.people, b.people)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY similarity DESC, similar_id))::INTEGER AS place,
       similar_id, shared_people, similarity
FROM pairs
WHERE shared_people >= 2 AND similarity >= 0.5
QUALIFY place <= 5
