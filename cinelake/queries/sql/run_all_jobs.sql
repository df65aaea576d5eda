-- Read raw_rows from read_typed_movies.
SELECT * FROM batch_reports_job
UNION ALL SELECT 'movies_total_ratings', key, NULL, total_vote_count FROM stream_vote_totals
