WITH ledger AS ({stock_ledger}),
tagged AS (
    SELECT l.*,
           CASE WHEN l.store_code NOT IN (SELECT store_code FROM store_master WHERE store_code IS NOT NULL)
                 AND l.barcode NOT IN (SELECT barcode FROM product_file WHERE barcode IS NOT NULL) THEN 'both'
                WHEN l.store_code NOT IN (SELECT store_code FROM store_master WHERE store_code IS NOT NULL) THEN 'store'
                WHEN l.barcode NOT IN (SELECT barcode FROM product_file WHERE barcode IS NOT NULL) THEN 'item' END AS missing
    FROM ledger l
)
SELECT source_type, missing, COUNT(*) AS row_count, CAST(SUM(in_qty) AS DECIMAL(28,4)) AS in_qty,
       CAST(SUM(out_qty) AS DECIMAL(28,4)) AS out_qty
FROM tagged WHERE missing IS NOT NULL GROUP BY source_type, missing
