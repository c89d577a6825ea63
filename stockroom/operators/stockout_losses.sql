WITH islands AS ({stock_islands}),
days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2025-07-02', DATE '2026-06-30', INTERVAL 1 DAY) s(d)),
item_days AS (
    SELECT i.store_code, i.barcode, d,
           EXISTS (SELECT 1 FROM islands x WHERE x.store_code = i.store_code AND x.barcode = i.barcode
                   AND d BETWEEN x.island_start AND x.island_end) AS in_stock
    FROM (SELECT store_code, barcode, MIN(island_start) AS since FROM islands GROUP BY ALL) i JOIN days ON d >= since
),
sold AS (SELECT store_code, barcode, txn_date AS d, SUM(sale_qty - rtn_qty) AS q FROM sale GROUP BY ALL),
totals AS (
    SELECT store_code, barcode, COUNT(*) FILTER (in_stock) AS in_stock_days, COUNT(*) FILTER (NOT in_stock) AS out_days,
           CAST(SUM(q) FILTER (in_stock) AS DECIMAL(19,4)) AS sold_qty
    FROM item_days LEFT JOIN sold USING (store_code, barcode, d) GROUP BY ALL
)
SELECT *, CAST(sold_qty AS DOUBLE) / in_stock_days * out_days AS lost_qty
FROM totals WHERE in_stock_days >= 28 AND out_days > 0 AND sold_qty > 0
