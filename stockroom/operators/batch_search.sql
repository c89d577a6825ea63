SELECT * FROM ({batch_report})
WHERE barcode ILIKE '%199%-0_%' OR sal_barcode ILIKE '%199%-0_%' OR user_barcode ILIKE '%199%-0_%'
ORDER BY store_name, barcode, sal_barcode
