WITH users AS (
    SELECT user_id FROM user_store_access UNION SELECT user_id FROM user_category_access
),
allowed_s AS (
    SELECT u.user_id, g.stores FROM users u
    LEFT JOIN (SELECT user_id, list(store_code ORDER BY store_code) AS stores FROM user_store_access GROUP BY user_id) g
      ON g.user_id = u.user_id
),
allowed_c AS (
    SELECT u.user_id, g.categories FROM users u
    LEFT JOIN (SELECT user_id, list(category ORDER BY category) AS categories FROM user_category_access
               WHERE category IN (SELECT category FROM product_file WHERE category IS NOT NULL)
               GROUP BY user_id) g
      ON g.user_id = u.user_id
)
SELECT a.user_id, l.store_name,
       CAST(SUM(COLUMNS('(.*_qty)$')) AS DECIMAL(19,4)) AS '\1', CAST(SUM(COLUMNS('(.*_value)$')) AS DECIMAL(38,8)) AS '\1'
FROM allowed_s a JOIN allowed_c c ON c.user_id = a.user_id
JOIN ({listed_rows}) l ON (a.stores IS NULL OR list_contains(a.stores, l.store_code))
             AND (c.categories IS NULL OR list_contains(c.categories, l.category))
GROUP BY a.user_id, l.store_name
