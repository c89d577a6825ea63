WITH ledger AS ({stock_ledger}),
daily AS (
    SELECT store_code, barcode, sal_barcode, txn_date, SUM(in_qty - out_qty) AS net_qty
    FROM ledger WHERE txn_date <= DATE '2026-06-30'
    GROUP BY store_code, barcode, sal_barcode, txn_date
),
rb AS (
    SELECT *, SUM(net_qty) OVER (PARTITION BY store_code, barcode, sal_barcode ORDER BY txn_date) AS running_balance
    FROM daily
),
starts AS (
    SELECT store_code, barcode, sal_barcode, txn_date AS cycle_start
    FROM (SELECT *, LAG(running_balance) OVER (PARTITION BY store_code, barcode, sal_barcode ORDER BY txn_date) AS prev
          FROM rb) x
    WHERE running_balance > 0 AND (prev IS NULL OR prev <= 0)
),
cycles AS (
    SELECT s.store_code, s.barcode, s.sal_barcode, s.cycle_start,
           COALESCE((SELECT MIN(r.txn_date) FROM rb r
                     WHERE r.store_code = s.store_code AND r.barcode = s.barcode AND r.sal_barcode = s.sal_barcode
                       AND r.txn_date > s.cycle_start AND r.running_balance <= 0), DATE '2026-06-30') AS cycle_end
    FROM starts s
),
batch_age AS (
    SELECT store_code, barcode, sal_barcode, MIN(cycle_start) AS first_stock_date, MAX(cycle_end) AS last_stock_date,
           CAST(SUM(datediff('day', cycle_start, cycle_end) + 1) AS BIGINT) AS stock_age_days
    FROM cycles GROUP BY store_code, barcode, sal_barcode
)
SELECT * FROM batch_age
