SELECT user_id, category FROM user_category_access
