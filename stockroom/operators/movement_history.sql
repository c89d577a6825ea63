SELECT store_code, barcode FROM ({stock_ledger})
WHERE txn_date <= DATE '2026-06-30'
GROUP BY ALL HAVING BOOL_OR(in_qty <> 0 OR out_qty <> 0)
