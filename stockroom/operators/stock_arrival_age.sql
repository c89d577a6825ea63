WITH ledger AS (SELECT * FROM ({stock_ledger}) WHERE txn_date <= DATE '2026-06-30'
), held AS (
    SELECT store_code, barcode, sal_barcode, SUM(in_qty - out_qty) AS on_hand FROM ledger GROUP BY ALL
    HAVING SUM(in_qty - out_qty) > 0
), days AS (
    SELECT store_code, barcode, sal_barcode, txn_date, SUM(in_qty) AS arrived FROM ledger WHERE in_qty > 0 GROUP BY ALL
), newest AS (
    SELECT *, SUM(arrived) OVER (PARTITION BY store_code, barcode, sal_barcode ORDER BY txn_date DESC) - arrived AS newer
    FROM days
), there AS (
    SELECT h.*, DATE '2026-06-30' - n.txn_date AS age, greatest(least(arrived, on_hand - newer), 0) AS part
    FROM held h LEFT JOIN newest n USING (store_code, barcode, sal_barcode)
), split AS (
    SELECT store_code, barcode, sal_barcode, on_hand,
           coalesce(SUM(part) FILTER (age <= 90), 0) AS a, coalesce(SUM(part) FILTER (age BETWEEN 91 AND 180), 0) AS b,
           coalesce(SUM(part) FILTER (age BETWEEN 181 AND 365), 0) AS c
    FROM there GROUP BY ALL
), prices AS (SELECT sal_barcode, MAX(cpu) AS cpu FROM product_stock GROUP BY sal_barcode)
SELECT store_code, barcode, sal_barcode, CAST(on_hand AS DECIMAL(19,4)) AS on_hand_qty,
       CAST(a AS DECIMAL(19,4)) AS qty_0_90, CAST(b AS DECIMAL(19,4)) AS qty_91_180, CAST(c AS DECIMAL(19,4)) AS qty_181_365,
       CAST(on_hand - a - b - c AS DECIMAL(19,4)) AS qty_over_365, cpu,
       CAST(CAST(on_hand - a - b - c AS DECIMAL(19,4)) * cpu AS DECIMAL(38,8)) AS old_cost_value
FROM split LEFT JOIN prices USING (sal_barcode)
