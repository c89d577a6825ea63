WITH stock AS (
    SELECT store_code, barcode, SUM(q) AS stock FROM (
        SELECT store_code, barcode, greatest(onhand_qty, 0) AS q FROM ({opening_onhand})
        UNION ALL
        SELECT store_code, barcode, pending_stock FROM ({pending_stock}) WHERE store_code <> '700000001'
    ) GROUP BY ALL
), demand AS (
    SELECT store_code, barcode, SUM(sale_qty - rtn_qty) AS sold FROM sale
    WHERE txn_date BETWEEN DATE '2026-06-03' AND DATE '2026-06-30' GROUP BY ALL
), needs AS (
    SELECT store_code, barcode, sold - coalesce(stock, 0) AS need
    FROM demand LEFT JOIN stock USING (store_code, barcode)
    WHERE sold > coalesce(stock, 0) AND store_code <> '700000001' AND store_code IN (SELECT store_code FROM store_master)
), served AS (
    SELECT n.store_code, n.barcode, need, coalesce(w.stock, 0) AS available,
           SUM(need) OVER (PARTITION BY n.barcode ORDER BY need DESC, n.store_code) - need AS earlier
    FROM needs n LEFT JOIN stock w ON w.barcode = n.barcode AND w.store_code = '700000001'
)
SELECT store_code, barcode, CAST(need AS DECIMAL(19,4)) AS need_qty, CAST(available AS DECIMAL(19,4)) AS available_qty,
       CAST(least(need, greatest(available - earlier, 0)) AS DECIMAL(19,4)) AS ship_qty
FROM served
