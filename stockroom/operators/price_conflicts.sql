SELECT sal_barcode, COUNT(*) AS price_rows, COUNT(DISTINCT barcode) AS barcodes,
       MIN(cpu) AS min_cpu, MAX(cpu) AS max_cpu, MIN(mrp) AS min_mrp, MAX(mrp) AS max_mrp
FROM product_stock GROUP BY sal_barcode
HAVING COUNT(DISTINCT barcode) > 1 OR COUNT(DISTINCT cpu) > 1 OR COUNT(DISTINCT mrp) > 1
