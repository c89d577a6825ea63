WITH daily AS (
    SELECT store_code, barcode, sal_barcode, txn_date,
           SUM(SUM(in_qty - out_qty)) OVER (PARTITION BY store_code, barcode, sal_barcode ORDER BY txn_date) AS balance
    FROM ({stock_ledger}) WHERE txn_date <= DATE '2026-06-30'
    GROUP BY store_code, barcode, sal_barcode, txn_date
),
first_stock AS (
    SELECT store_code, barcode, sal_barcode, MIN(txn_date) AS first_stock_date FROM daily WHERE balance > 0
    GROUP BY store_code, barcode, sal_barcode
),
sale_days AS (
    SELECT store_code, barcode, sal_barcode, txn_date
    FROM sale WHERE txn_date <= DATE '2026-06-30'
    GROUP BY store_code, barcode, sal_barcode, txn_date
    HAVING SUM(sale_qty - rtn_qty) > 0
),
last_sale AS (
    SELECT store_code, barcode, sal_barcode, MAX(txn_date) AS last_sale_date FROM sale_days
    GROUP BY store_code, barcode, sal_barcode
)
SELECT l.store_code, l.store_name, l.barcode, l.sal_barcode, l.item_name, l.category, l.on_hand_stock_qty,
       l.on_hand_cost_value, s.last_sale_date,
       CAST(datediff('day', s.last_sale_date, DATE '2026-06-30') AS BIGINT) AS days_since_sale
FROM ({listed_rows}) l
LEFT JOIN last_sale s ON s.store_code = l.store_code AND s.barcode = l.barcode AND s.sal_barcode = l.sal_barcode
LEFT JOIN first_stock f ON f.store_code = l.store_code AND f.barcode = l.barcode AND f.sal_barcode = l.sal_barcode
WHERE l.on_hand_stock_qty > 0 AND l.store_code <> '700000001'
  AND COALESCE(s.last_sale_date, f.first_stock_date) < DATE '2026-06-30' - INTERVAL 90 DAY
