WITH ledger AS ({stock_ledger}),
onhand AS (
    SELECT store_code, barcode, sal_barcode,
           CAST(COALESCE(SUM(in_qty - out_qty) FILTER (WHERE txn_date < DATE '2026-06-30'), 0) AS DECIMAL(19,4)) AS opening_qty,
           CAST(SUM(in_qty - out_qty) AS DECIMAL(19,4)) AS onhand_qty
    FROM ledger WHERE txn_date <= DATE '2026-06-30'
    GROUP BY store_code, barcode, sal_barcode
)
SELECT * FROM onhand
