WITH sent AS (
    SELECT challan_no, delivery_to, barcode, sal_barcode, SUM(del_qty) AS sent_qty, MIN(txn_date) AS first_dispatch_date
    FROM store_delivery_details
    WHERE txn_date <= DATE '2026-06-30' AND (status IS NULL OR upper(trim(status)) <> 'REJECTED')
    GROUP BY challan_no, delivery_to, barcode, sal_barcode
),
got AS (
    SELECT challan_no, barcode, sal_barcode, SUM(rcv_qty) AS received_qty, COUNT(*) AS receipt_rows
    FROM store_delivery_receive WHERE txn_date <= DATE '2026-06-30'
    GROUP BY challan_no, barcode, sal_barcode
),
pending AS (
    SELECT s.delivery_to AS store_code, s.barcode, s.sal_barcode,
           CAST(SUM(GREATEST(s.sent_qty - COALESCE(g.received_qty, 0), 0)) AS DECIMAL(19,4)) AS pending_stock
    FROM sent s LEFT JOIN got g
      ON s.challan_no = g.challan_no AND s.barcode = g.barcode AND s.sal_barcode = g.sal_barcode
    GROUP BY s.delivery_to, s.barcode, s.sal_barcode
)
SELECT * FROM pending
