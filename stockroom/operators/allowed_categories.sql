WITH users AS (
    SELECT user_id FROM user_store_access UNION SELECT user_id FROM user_category_access
),
allowed_c AS (
    SELECT u.user_id, g.categories FROM users u
    LEFT JOIN (SELECT user_id, list(category ORDER BY category) AS categories FROM user_category_access
               WHERE category IN (SELECT category FROM product_file WHERE category IS NOT NULL)
               GROUP BY user_id) g
      ON g.user_id = u.user_id
)
SELECT user_id, categories FROM allowed_c
