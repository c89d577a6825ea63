WITH positions AS (
    SELECT TRUE AS now, * FROM ({store_report})
    UNION ALL SELECT FALSE, * FROM ({store_report_before})
)
SELECT store_name, MAX(on_hand_stock_qty) FILTER (now) AS on_hand_qty, MAX(on_hand_cost_value) FILTER (now) AS on_hand_cost_value,
       MAX(on_hand_stock_qty) FILTER (NOT now) AS before_qty, MAX(on_hand_cost_value) FILTER (NOT now) AS before_cost_value,
       CAST(SUM(CASE WHEN now THEN lt_sale_qty ELSE -lt_sale_qty END) AS DECIMAL(19,4)) AS sold_qty
FROM positions GROUP BY store_name
