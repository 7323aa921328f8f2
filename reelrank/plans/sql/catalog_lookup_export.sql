SELECT item_id, title, title[1:50] AS short_title,
    list_filter(pieces, lambda g, i: g NOT IN ('', '(no genres listed)') AND list_position(pieces, g) = i)
        AS genre_list,
    'tt' || imdb_id AS imdb_key
FROM (SELECT *, string_split(coalesce(genres, ''), '|') AS pieces FROM movies) LEFT JOIN movie_links USING (item_id)
