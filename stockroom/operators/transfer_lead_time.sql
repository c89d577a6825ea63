WITH sent AS (
    SELECT challan_no, delivery_from, delivery_to, barcode, sal_barcode, MIN(txn_date) AS sent_date
    FROM store_delivery_details
    WHERE txn_date IS NOT NULL AND (status IS NULL OR upper(trim(status)) <> 'REJECTED')
    GROUP BY challan_no, delivery_from, delivery_to, barcode, sal_barcode
),
got AS (
    SELECT challan_no, delivery_to, barcode, sal_barcode, MIN(txn_date) AS received_date
    FROM store_delivery_receive WHERE txn_date IS NOT NULL
    GROUP BY challan_no, delivery_to, barcode, sal_barcode
)
SELECT s.delivery_from, s.delivery_to, CAST(date_trunc('month', s.sent_date) AS DATE) AS month,
       COUNT(*) AS lines, COUNT(g.received_date) AS received,
       AVG(datediff('day', s.sent_date, g.received_date)) AS avg_lead_days,
       CAST(MAX(datediff('day', s.sent_date, g.received_date)) AS BIGINT) AS max_lead_days
FROM sent s LEFT JOIN got g
  ON g.challan_no = s.challan_no AND g.barcode = s.barcode AND g.sal_barcode = s.sal_barcode
 AND g.delivery_to = s.delivery_to
GROUP BY s.delivery_from, s.delivery_to, CAST(date_trunc('month', s.sent_date) AS DATE)
