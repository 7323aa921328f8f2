SELECT request_id, pos, item_id, list_size, title[1:50] AS short_title, 'tt' || imdb_id AS imdb_key
FROM keyed_requests JOIN store_items USING (cache_key) JOIN movies USING (item_id) LEFT JOIN movie_links USING (item_id)
WHERE pos <= 20
