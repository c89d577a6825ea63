SELECT 'purchase_rcv_details' AS table_name, status_norm, COUNT(*) AS row_count, (status_norm IS NULL OR status_norm NOT IN ('REJECTED', 'PENDING')) AS counted FROM (SELECT upper(trim(status)) AS status_norm FROM purchase_rcv_details) x GROUP BY status_norm
UNION ALL
SELECT 'store_delivery_receive' AS table_name, status_norm, COUNT(*) AS row_count, TRUE AS counted FROM (SELECT upper(trim(status)) AS status_norm FROM store_delivery_receive) x GROUP BY status_norm
UNION ALL
SELECT 'store_delivery_details' AS table_name, status_norm, COUNT(*) AS row_count, (status_norm IS NULL OR status_norm NOT IN ('REJECTED')) AS counted FROM (SELECT upper(trim(status)) AS status_norm FROM store_delivery_details) x GROUP BY status_norm
UNION ALL
SELECT 'store_dml' AS table_name, status_norm, COUNT(*) AS row_count, (status_norm IS NULL OR status_norm NOT IN ('REJECTED')) AS counted FROM (SELECT upper(trim(status)) AS status_norm FROM store_dml) x GROUP BY status_norm
UNION ALL
SELECT 'purchase_return_details' AS table_name, status_norm, COUNT(*) AS row_count, (status_norm IS NULL OR status_norm NOT IN ('REJECTED')) AS counted FROM (SELECT upper(trim(status)) AS status_norm FROM purchase_return_details) x GROUP BY status_norm
