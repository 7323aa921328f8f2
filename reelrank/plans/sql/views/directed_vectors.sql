SELECT *, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm FROM item_vectors WHERE norm > 0
