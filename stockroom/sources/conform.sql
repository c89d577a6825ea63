SELECT challan_no, txn_date, delivery_from, delivery_to, barcode, sal_barcode, cpu, mrp, del_qty, rcv_qty, status FROM store_delivery_receive
