SELECT store_code, store_name FROM store_master ORDER BY store_name, store_code
