WITH ledger AS ({stock_ledger}),
balances AS (
    SELECT p.month_end, l.store_code, l.sal_barcode, SUM(l.in_qty - l.out_qty) AS net
    FROM (SELECT DISTINCT month_end FROM ({month_end_positions})) p JOIN ledger l ON l.txn_date <= p.month_end GROUP BY ALL
),
receipts AS (
    SELECT sal_barcode, txn_date, MAX(cpu) AS cpu FROM purchase_rcv_details
    WHERE cpu IS NOT NULL AND (status IS NULL OR upper(trim(status)) NOT IN ('REJECTED', 'PENDING')) GROUP BY ALL
),
past AS (
    SELECT b.month_end, b.store_code, SUM(CAST(b.net AS DECIMAL(19,4)) * coalesce(r.cpu, f.cpu)) AS past_cost_value
    FROM balances b ASOF LEFT JOIN receipts r ON r.sal_barcode = b.sal_barcode AND r.txn_date <= b.month_end
    LEFT JOIN ({collapse_prices}) f ON f.sal_barcode = b.sal_barcode GROUP BY ALL
)
SELECT m.month_end, m.store_code, m.on_hand_qty, m.on_hand_cost_value AS current_cost_value,
       CAST(past_cost_value AS DECIMAL(38,8)) AS past_cost_value
FROM ({month_end_positions}) m JOIN past USING (month_end, store_code)
