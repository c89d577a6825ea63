WITH ledger AS (
    SELECT store_code, barcode, sal_barcode, txn_date, CAST(pur_qty AS DECIMAL(18,4)) AS in_qty,
           CAST(0 AS DECIMAL(18,4)) AS out_qty, 'PURCHASE' AS source_type
    FROM purchase_rcv_details
    WHERE status IS NULL OR upper(trim(status)) NOT IN ('REJECTED', 'PENDING')
    UNION ALL
    SELECT delivery_to, barcode, sal_barcode, txn_date, rcv_qty, 0, 'DELIVERY_RECEIVE'
    FROM store_delivery_receive
    UNION ALL
    SELECT store_code, barcode, sal_barcode, txn_date, rtn_qty, sale_qty, 'SALE'
    FROM sale
    UNION ALL
    SELECT store_code, barcode, sal_barcode, txn_date,
           CASE WHEN adj_qty > 0 THEN adj_qty ELSE 0 END,
           CASE WHEN adj_qty < 0 THEN -adj_qty ELSE 0 END, 'ADJUSTMENT'
    FROM inv_tracking_summary
    UNION ALL
    SELECT delivery_from, barcode, sal_barcode, txn_date, 0, del_qty, 'DELIVERY_DISPATCH'
    FROM store_delivery_details
    WHERE status IS NULL OR upper(trim(status)) <> 'REJECTED'
    UNION ALL
    SELECT store_code, barcode, sal_barcode, txn_date, 0, dml_qty, 'DAMAGE'
    FROM store_dml
    WHERE status IS NULL OR upper(trim(status)) <> 'REJECTED'
    UNION ALL
    SELECT store_code, barcode, sal_barcode, txn_date, 0, rtn_qty, 'PURCHASE_RETURN'
    FROM purchase_return_details
    WHERE status IS NULL OR upper(trim(status)) <> 'REJECTED'
)
SELECT store_code, barcode, sal_barcode, txn_date, CAST(in_qty AS DECIMAL(18,4)) AS in_qty, CAST(out_qty AS DECIMAL(18,4)) AS out_qty, source_type FROM ledger
