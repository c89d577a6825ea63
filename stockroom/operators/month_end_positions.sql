WITH ledger AS ({stock_ledger}),
prices AS (
    SELECT sal_barcode, MAX(barcode) AS barcode, MAX(cpu) AS cpu, MAX(mrp) AS mrp
    FROM product_stock GROUP BY sal_barcode
),
month_ends AS (
    SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
    FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-12-01', INTERVAL 1 MONTH) t(m)
),
batch_bal AS (
    SELECT e.month_end, l.store_code, l.sal_barcode, SUM(l.in_qty - l.out_qty) AS net
    FROM month_ends e JOIN ledger l ON l.txn_date <= e.month_end
    GROUP BY e.month_end, l.store_code, l.sal_barcode
)
SELECT b.month_end, b.store_code, CAST(SUM(b.net) AS DECIMAL(19,4)) AS on_hand_qty,
       CAST(SUM(CAST(b.net AS DECIMAL(19,4)) * p.cpu) AS DECIMAL(38,8)) AS on_hand_cost_value
FROM batch_bal b LEFT JOIN prices p ON p.sal_barcode = b.sal_barcode
GROUP BY b.month_end, b.store_code
