SELECT item_id, finite AS features
FROM (SELECT *, list_filter(features, lambda x: isfinite(x)) AS finite FROM item_factors WHERE len(features) = 10)
WHERE len(finite) = 10
