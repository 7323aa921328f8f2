SELECT key_user AS user_id, key_tier AS tier, pos, item_id, score
FROM store_items
WHERE (key_tier = 'nearline' AND score IS NOT NULL) OR (key_tier = 'offline' AND regexp_full_match(piece, '\d{1,18}'))
