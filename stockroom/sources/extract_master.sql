SELECT barcode, user_barcode, category, sub_category, item_name FROM product_file
