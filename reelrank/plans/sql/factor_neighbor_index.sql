SELECT item_id, rank, neighbor_id, sim FROM model_neighbors
