SELECT user_id, store_code FROM user_store_access ORDER BY user_id, store_code
