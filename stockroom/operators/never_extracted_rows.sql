SELECT 'purchase_rcv_details' AS table_name, COUNT(*) FILTER (WHERE txn_date IS NULL) AS null_dated, COUNT(*) FILTER (WHERE txn_date < DATE '2000-01-01') AS pre_floor, COUNT(*) FILTER (WHERE txn_date > DATE '2026-12-31') AS future_dated FROM purchase_rcv_details
UNION ALL
SELECT 'store_delivery_details' AS table_name, COUNT(*) FILTER (WHERE txn_date IS NULL) AS null_dated, COUNT(*) FILTER (WHERE txn_date < DATE '2000-01-01') AS pre_floor, COUNT(*) FILTER (WHERE txn_date > DATE '2026-12-31') AS future_dated FROM store_delivery_details
UNION ALL
SELECT 'store_delivery_receive' AS table_name, COUNT(*) FILTER (WHERE txn_date IS NULL) AS null_dated, COUNT(*) FILTER (WHERE txn_date < DATE '2000-01-01') AS pre_floor, COUNT(*) FILTER (WHERE txn_date > DATE '2026-12-31') AS future_dated FROM store_delivery_receive
UNION ALL
SELECT 'store_dml' AS table_name, COUNT(*) FILTER (WHERE txn_date IS NULL) AS null_dated, COUNT(*) FILTER (WHERE txn_date < DATE '2000-01-01') AS pre_floor, COUNT(*) FILTER (WHERE txn_date > DATE '2026-12-31') AS future_dated FROM store_dml
UNION ALL
SELECT 'purchase_return_details' AS table_name, COUNT(*) FILTER (WHERE txn_date IS NULL) AS null_dated, COUNT(*) FILTER (WHERE txn_date < DATE '2000-01-01') AS pre_floor, COUNT(*) FILTER (WHERE txn_date > DATE '2026-12-31') AS future_dated FROM purchase_return_details
UNION ALL
SELECT 'inv_tracking_summary' AS table_name, COUNT(*) FILTER (WHERE txn_date IS NULL) AS null_dated, COUNT(*) FILTER (WHERE txn_date < DATE '2000-01-01') AS pre_floor, COUNT(*) FILTER (WHERE txn_date > DATE '2026-12-31') AS future_dated FROM inv_tracking_summary
UNION ALL
SELECT 'sale' AS table_name, COUNT(*) FILTER (WHERE txn_date IS NULL) AS null_dated, COUNT(*) FILTER (WHERE txn_date < DATE '2000-01-01') AS pre_floor, COUNT(*) FILTER (WHERE txn_date > DATE '2026-12-31') AS future_dated FROM sale
