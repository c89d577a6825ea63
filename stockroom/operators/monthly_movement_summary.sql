WITH ledger AS ({stock_ledger})
SELECT store_code, CAST(date_trunc('month', txn_date) AS DATE) AS month, source_type, COUNT(*) AS row_count,
       CAST(SUM(in_qty) AS DECIMAL(28,4)) AS in_qty, CAST(SUM(out_qty) AS DECIMAL(28,4)) AS out_qty
FROM ledger WHERE txn_date IS NOT NULL
GROUP BY store_code, CAST(date_trunc('month', txn_date) AS DATE), source_type
