SELECT 'store_master' AS table_name, store_code AS key_value, COUNT(*) AS n
FROM store_master WHERE store_code IS NOT NULL GROUP BY store_code HAVING COUNT(*) > 1
UNION ALL
SELECT 'product_file', barcode, COUNT(*) FROM product_file WHERE barcode IS NOT NULL GROUP BY barcode HAVING COUNT(*) > 1
