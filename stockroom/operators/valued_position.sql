SELECT * EXCLUDE (item_moved) FROM ({priced_positions})
