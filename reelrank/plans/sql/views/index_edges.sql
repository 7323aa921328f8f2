SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY sim DESC, neighbor_id)::INT AS rank
FROM item_similarities QUALIFY rank <= 100
