SELECT line_no, order_id, order_item_id, missing_keys FROM resolved WHERE len(missing_keys) > 0
