SELECT item_id, title, genres, imdb_id, tmdb_id FROM delivered_movies LEFT JOIN delivered_links USING (item_id)
