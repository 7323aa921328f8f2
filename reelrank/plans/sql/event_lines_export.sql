SELECT event_id,
    concat_ws(' ', user_id, item_id, if(stars = 0, '0', rtrim(rtrim(printf('%.6f', stars), '0'), '.'))) AS raw_line
FROM (SELECT *, round(rating, 6) AS stars FROM valid_events)
