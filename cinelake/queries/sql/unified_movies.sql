WITH linked AS (
    SELECT f.*, if(row_number() OVER (
               PARTITION BY catalog_id ORDER BY vote_count DESC NULLS LAST, movie_id) = 1,
               catalog_id, NULL) AS link
    FROM stream_latest_movies f JOIN catalog_feed_match USING (movie_id)),
sides AS (
    SELECT *, if(rating IS NOT NULL AND votes > 0, votes, 0)::BIGINT AS catalog_votes,
           if(vote_average IS NOT NULL AND vote_count > 0, vote_count, 0)::BIGINT AS feed_votes
    FROM distinct_rows FULL JOIN linked ON id = link)
SELECT id AS catalog_id, movie_id,
       CASE WHEN id IS NULL THEN 'feed' WHEN movie_id IS NULL THEN 'catalog' ELSE 'both' END AS source,
       if(id IS NULL, title, name) AS title,
       if(id IS NULL, try_cast(regexp_extract(release_date, '[0-9]{4}') AS INTEGER), first_year) AS year,
       gross_income, popularity, catalog_votes + feed_votes AS votes,
       (catalog_votes * coalesce(rating, 0) + feed_votes * coalesce(vote_average, 0))
           / nullif(catalog_votes + feed_votes, 0) AS rating
FROM sides
