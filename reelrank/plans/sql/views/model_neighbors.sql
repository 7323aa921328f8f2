SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(sim, 6) DESC, neighbor_id)::INT AS rank
FROM cosine_pairs QUALIFY rank <= 100
