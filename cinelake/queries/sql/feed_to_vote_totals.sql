-- Read movie_objects from playing_items.
SELECT * FROM stream_vote_totals
