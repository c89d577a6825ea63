WITH totals AS (
    SELECT store_name, barcode, user_barcode, category, sub_category, item_name, CAST(SUM(COLUMNS('(.*_qty)$')) AS DECIMAL(19,4)) AS '\1', CAST(SUM(COLUMNS('(.*_value)$')) AS DECIMAL(38,8)) AS '\1'
    FROM ({listed_rows}) GROUP BY ALL
)
SELECT DATE '2026-06-30' AS report_date, t.*, a.stock_age_days
FROM totals t JOIN store_master s ON s.store_name = t.store_name
LEFT JOIN ({item_stock_age}) a ON a.store_code = s.store_code AND a.barcode = t.barcode
ORDER BY t.store_name, t.barcode
