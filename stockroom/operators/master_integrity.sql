SELECT TRUE AS ok
WHERE NOT EXISTS (SELECT store_code FROM store_master WHERE store_code IS NOT NULL GROUP BY store_code HAVING COUNT(*) > 1)
  AND NOT EXISTS (SELECT barcode FROM product_file WHERE barcode IS NOT NULL GROUP BY barcode HAVING COUNT(*) > 1)
