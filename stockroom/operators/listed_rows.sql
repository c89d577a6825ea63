SELECT * EXCLUDE (item_moved) FROM ({priced_positions}) WHERE item_moved OR store_code = '700000001'
