WITH ledger AS ({stock_ledger})
SELECT store_code, barcode, sal_barcode, CAST(SUM(in_qty) - SUM(out_qty) AS DECIMAL(19,4)) AS stock_qty
FROM ledger WHERE txn_date <= DATE '2026-06-30'
GROUP BY store_code, barcode, sal_barcode
