SELECT store_code, barcode, sal_barcode, CAST(SUM(out_qty - in_qty) AS DECIMAL(19,4)) AS lt_sale_qty
FROM ({stock_ledger}) WHERE source_type = 'SALE' AND txn_date <= DATE '2026-06-30'
GROUP BY ALL
