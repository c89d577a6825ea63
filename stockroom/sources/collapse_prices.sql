SELECT MAX(barcode) AS barcode, sal_barcode, MAX(cpu) AS cpu, MAX(mrp) AS mrp FROM product_stock GROUP BY sal_barcode
