SELECT DATE '2026-06-30' AS report_date, r.* EXCLUDE (store_code), a.stock_age_days
FROM ({listed_rows}) r LEFT JOIN ({batch_stock_age}) a USING (store_code, barcode, sal_barcode)
ORDER BY store_name, barcode, sal_barcode
