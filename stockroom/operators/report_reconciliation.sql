WITH totals AS (
    SELECT 'batch' AS report, store_name, on_hand_stock_qty FROM ({batch_report})
    UNION ALL SELECT 'item', store_name, on_hand_stock_qty FROM ({item_report})
    UNION ALL SELECT 'store', store_name, on_hand_stock_qty FROM ({store_report})
)
SELECT store_name, (SELECT COUNT(*) FROM store_master s WHERE s.store_name = t.store_name) AS stores,
       CAST(SUM(on_hand_stock_qty) FILTER (report = 'batch') AS DECIMAL(19,4)) AS batch_on_hand,
       CAST(SUM(on_hand_stock_qty) FILTER (report = 'item') AS DECIMAL(19,4)) AS item_on_hand,
       CAST(SUM(on_hand_stock_qty) FILTER (report = 'store') AS DECIMAL(19,4)) AS store_on_hand
FROM totals t GROUP BY store_name
