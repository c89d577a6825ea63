SELECT 'store_master' AS table_name, 'store_code' AS column_name, CAST(COUNT(*) FILTER (WHERE store_code IS NULL) AS BIGINT) AS violations FROM store_master x
UNION ALL
SELECT 'store_master' AS table_name, 'store_name' AS column_name, CAST(COUNT(*) FILTER (WHERE store_name IS NULL) AS BIGINT) AS violations FROM store_master x
UNION ALL
SELECT 'product_file' AS table_name, 'barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE barcode IS NULL) AS BIGINT) AS violations FROM product_file x
UNION ALL
SELECT 'product_stock' AS table_name, 'barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE barcode IS NULL) AS BIGINT) AS violations FROM (SELECT MAX(barcode) AS barcode, sal_barcode FROM product_stock GROUP BY sal_barcode) x
UNION ALL
SELECT 'product_stock' AS table_name, 'sal_barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE sal_barcode IS NULL) AS BIGINT) AS violations FROM (SELECT MAX(barcode) AS barcode, sal_barcode FROM product_stock GROUP BY sal_barcode) x
UNION ALL
SELECT 'purchase_rcv_details' AS table_name, 'challan_no' AS column_name, CAST(COUNT(*) FILTER (WHERE challan_no IS NULL) AS BIGINT) AS violations FROM purchase_rcv_details x
UNION ALL
SELECT 'purchase_rcv_details' AS table_name, 'txn_date' AS column_name, CAST(COUNT(*) FILTER (WHERE txn_date IS NULL) AS BIGINT) AS violations FROM purchase_rcv_details x
UNION ALL
SELECT 'purchase_rcv_details' AS table_name, 'store_code' AS column_name, CAST(COUNT(*) FILTER (WHERE store_code IS NULL) AS BIGINT) AS violations FROM purchase_rcv_details x
UNION ALL
SELECT 'purchase_rcv_details' AS table_name, 'barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE barcode IS NULL) AS BIGINT) AS violations FROM purchase_rcv_details x
UNION ALL
SELECT 'purchase_rcv_details' AS table_name, 'sal_barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE sal_barcode IS NULL) AS BIGINT) AS violations FROM purchase_rcv_details x
UNION ALL
SELECT 'purchase_rcv_details' AS table_name, 'pur_qty' AS column_name, CAST(COUNT(*) FILTER (WHERE pur_qty IS NULL) AS BIGINT) AS violations FROM purchase_rcv_details x
UNION ALL
SELECT 'purchase_return_details' AS table_name, 'challan_no' AS column_name, CAST(COUNT(*) FILTER (WHERE challan_no IS NULL) AS BIGINT) AS violations FROM purchase_return_details x
UNION ALL
SELECT 'purchase_return_details' AS table_name, 'txn_date' AS column_name, CAST(COUNT(*) FILTER (WHERE txn_date IS NULL) AS BIGINT) AS violations FROM purchase_return_details x
UNION ALL
SELECT 'purchase_return_details' AS table_name, 'store_code' AS column_name, CAST(COUNT(*) FILTER (WHERE store_code IS NULL) AS BIGINT) AS violations FROM purchase_return_details x
UNION ALL
SELECT 'purchase_return_details' AS table_name, 'barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE barcode IS NULL) AS BIGINT) AS violations FROM purchase_return_details x
UNION ALL
SELECT 'purchase_return_details' AS table_name, 'sal_barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE sal_barcode IS NULL) AS BIGINT) AS violations FROM purchase_return_details x
UNION ALL
SELECT 'purchase_return_details' AS table_name, 'rtn_qty' AS column_name, CAST(COUNT(*) FILTER (WHERE rtn_qty IS NULL) AS BIGINT) AS violations FROM purchase_return_details x
UNION ALL
SELECT 'store_delivery_details' AS table_name, 'challan_no' AS column_name, CAST(COUNT(*) FILTER (WHERE challan_no IS NULL) AS BIGINT) AS violations FROM store_delivery_details x
UNION ALL
SELECT 'store_delivery_details' AS table_name, 'txn_date' AS column_name, CAST(COUNT(*) FILTER (WHERE txn_date IS NULL) AS BIGINT) AS violations FROM store_delivery_details x
UNION ALL
SELECT 'store_delivery_details' AS table_name, 'delivery_from' AS column_name, CAST(COUNT(*) FILTER (WHERE delivery_from IS NULL) AS BIGINT) AS violations FROM store_delivery_details x
UNION ALL
SELECT 'store_delivery_details' AS table_name, 'delivery_to' AS column_name, CAST(COUNT(*) FILTER (WHERE delivery_to IS NULL) AS BIGINT) AS violations FROM store_delivery_details x
UNION ALL
SELECT 'store_delivery_details' AS table_name, 'barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE barcode IS NULL) AS BIGINT) AS violations FROM store_delivery_details x
UNION ALL
SELECT 'store_delivery_details' AS table_name, 'sal_barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE sal_barcode IS NULL) AS BIGINT) AS violations FROM store_delivery_details x
UNION ALL
SELECT 'store_delivery_details' AS table_name, 'del_qty' AS column_name, CAST(COUNT(*) FILTER (WHERE del_qty IS NULL) AS BIGINT) AS violations FROM store_delivery_details x
UNION ALL
SELECT 'store_delivery_receive' AS table_name, 'challan_no' AS column_name, CAST(COUNT(*) FILTER (WHERE challan_no IS NULL) AS BIGINT) AS violations FROM store_delivery_receive x
UNION ALL
SELECT 'store_delivery_receive' AS table_name, 'txn_date' AS column_name, CAST(COUNT(*) FILTER (WHERE txn_date IS NULL) AS BIGINT) AS violations FROM store_delivery_receive x
UNION ALL
SELECT 'store_delivery_receive' AS table_name, 'delivery_from' AS column_name, CAST(COUNT(*) FILTER (WHERE delivery_from IS NULL) AS BIGINT) AS violations FROM store_delivery_receive x
UNION ALL
SELECT 'store_delivery_receive' AS table_name, 'delivery_to' AS column_name, CAST(COUNT(*) FILTER (WHERE delivery_to IS NULL) AS BIGINT) AS violations FROM store_delivery_receive x
UNION ALL
SELECT 'store_delivery_receive' AS table_name, 'barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE barcode IS NULL) AS BIGINT) AS violations FROM store_delivery_receive x
UNION ALL
SELECT 'store_delivery_receive' AS table_name, 'sal_barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE sal_barcode IS NULL) AS BIGINT) AS violations FROM store_delivery_receive x
UNION ALL
SELECT 'store_delivery_receive' AS table_name, 'rcv_qty' AS column_name, CAST(COUNT(*) FILTER (WHERE rcv_qty IS NULL) AS BIGINT) AS violations FROM store_delivery_receive x
UNION ALL
SELECT 'sale' AS table_name, 'invoice_no' AS column_name, CAST(COUNT(*) FILTER (WHERE invoice_no IS NULL) AS BIGINT) AS violations FROM sale x
UNION ALL
SELECT 'sale' AS table_name, 'txn_date' AS column_name, CAST(COUNT(*) FILTER (WHERE txn_date IS NULL) AS BIGINT) AS violations FROM sale x
UNION ALL
SELECT 'sale' AS table_name, 'store_code' AS column_name, CAST(COUNT(*) FILTER (WHERE store_code IS NULL) AS BIGINT) AS violations FROM sale x
UNION ALL
SELECT 'sale' AS table_name, 'barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE barcode IS NULL) AS BIGINT) AS violations FROM sale x
UNION ALL
SELECT 'sale' AS table_name, 'sal_barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE sal_barcode IS NULL) AS BIGINT) AS violations FROM sale x
UNION ALL
SELECT 'sale' AS table_name, 'sale_qty' AS column_name, CAST(COUNT(*) FILTER (WHERE sale_qty IS NULL) AS BIGINT) AS violations FROM sale x
UNION ALL
SELECT 'sale' AS table_name, 'rtn_qty' AS column_name, CAST(COUNT(*) FILTER (WHERE rtn_qty IS NULL) AS BIGINT) AS violations FROM sale x
UNION ALL
SELECT 'store_dml' AS table_name, 'challan_no' AS column_name, CAST(COUNT(*) FILTER (WHERE challan_no IS NULL) AS BIGINT) AS violations FROM store_dml x
UNION ALL
SELECT 'store_dml' AS table_name, 'txn_date' AS column_name, CAST(COUNT(*) FILTER (WHERE txn_date IS NULL) AS BIGINT) AS violations FROM store_dml x
UNION ALL
SELECT 'store_dml' AS table_name, 'store_code' AS column_name, CAST(COUNT(*) FILTER (WHERE store_code IS NULL) AS BIGINT) AS violations FROM store_dml x
UNION ALL
SELECT 'store_dml' AS table_name, 'barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE barcode IS NULL) AS BIGINT) AS violations FROM store_dml x
UNION ALL
SELECT 'store_dml' AS table_name, 'sal_barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE sal_barcode IS NULL) AS BIGINT) AS violations FROM store_dml x
UNION ALL
SELECT 'store_dml' AS table_name, 'dml_qty' AS column_name, CAST(COUNT(*) FILTER (WHERE dml_qty IS NULL) AS BIGINT) AS violations FROM store_dml x
UNION ALL
SELECT 'inv_tracking_summary' AS table_name, 'store_code' AS column_name, CAST(COUNT(*) FILTER (WHERE store_code IS NULL) AS BIGINT) AS violations FROM inv_tracking_summary x
UNION ALL
SELECT 'inv_tracking_summary' AS table_name, 'barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE barcode IS NULL) AS BIGINT) AS violations FROM inv_tracking_summary x
UNION ALL
SELECT 'inv_tracking_summary' AS table_name, 'sal_barcode' AS column_name, CAST(COUNT(*) FILTER (WHERE sal_barcode IS NULL) AS BIGINT) AS violations FROM inv_tracking_summary x
UNION ALL
SELECT 'inv_tracking_summary' AS table_name, 'adj_qty' AS column_name, CAST(COUNT(*) FILTER (WHERE adj_qty IS NULL) AS BIGINT) AS violations FROM inv_tracking_summary x
