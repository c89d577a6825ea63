WITH ledger AS ({stock_ledger}),
bal AS (
    SELECT store_code, barcode, sal_barcode, CAST(SUM(in_qty - out_qty) AS DECIMAL(19,4)) AS onhand_qty,
           MAX(txn_date) AS last_movement_date
    FROM ledger WHERE txn_date <= DATE '2026-06-30' GROUP BY store_code, barcode, sal_barcode
)
SELECT b.store_code, (SELECT MIN(s.store_name) FROM store_master s WHERE s.store_code = b.store_code) AS store_name,
       b.barcode, b.sal_barcode, b.onhand_qty, b.last_movement_date
FROM bal b WHERE b.onhand_qty < 0
