WITH ledger AS ({stock_ledger}),
daily AS (
    SELECT store_code, barcode, sal_barcode, txn_date, SUM(in_qty - out_qty) AS net_qty
    FROM ledger WHERE txn_date <= DATE '2026-06-30'
    GROUP BY store_code, barcode, sal_barcode, txn_date
),
rb AS (
    SELECT *, SUM(net_qty) OVER (PARTITION BY store_code, barcode, sal_barcode ORDER BY txn_date) AS running_balance
    FROM daily
)
SELECT store_code, barcode, sal_barcode, txn_date, CAST(net_qty AS DECIMAL(19,4)) AS net_qty,
       CAST(running_balance AS DECIMAL(19,4)) AS running_balance FROM rb
