SELECT line_id, kind, user_id, item_id, rating FROM typed_wire_lines
