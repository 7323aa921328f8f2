SELECT line_id, status, user_id, item_id, rating,
    make_timestamp(if(epoch_s < 4102444800, epoch_s, NULL) * 1000000) AS rated_at
FROM rating_lines
