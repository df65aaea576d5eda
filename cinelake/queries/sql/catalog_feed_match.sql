SELECT movie_id, title, count(id) OVER (PARTITION BY movie_id) AS candidates, id AS catalog_id,
       vote_average - rating AS rating_gap
FROM feed_titles LEFT JOIN catalog_titles USING (text, first_year)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY votes DESC NULLS LAST, id) = 1
