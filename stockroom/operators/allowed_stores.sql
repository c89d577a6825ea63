WITH users AS (
    SELECT user_id FROM user_store_access UNION SELECT user_id FROM user_category_access
),
allowed_s AS (
    SELECT u.user_id, g.stores FROM users u
    LEFT JOIN (SELECT user_id, list(store_code ORDER BY store_code) AS stores FROM user_store_access GROUP BY user_id) g
      ON g.user_id = u.user_id
)
SELECT user_id, stores FROM allowed_s
