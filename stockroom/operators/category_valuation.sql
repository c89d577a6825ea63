SELECT store_name, category, CAST(SUM(on_hand_stock_qty) AS DECIMAL(19,4)) AS on_hand_qty,
       CAST(SUM(on_hand_cost_value) AS DECIMAL(38,8)) AS on_hand_cost_value,
       CAST(SUM(on_hand_sal_value) AS DECIMAL(38,8)) AS on_hand_sal_value
FROM ({listed_rows}) GROUP BY ALL
