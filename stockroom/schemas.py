"""Table schemas, NOT NULL declarations and the column maps of the refresh job.

Every stored quantity and price is ``decimal(18,4)`` and every code a string (leading zeros matter).
Aggregated quantities are reported as ``decimal(19,4)`` and values (quantity times price) as
``decimal(38,8)`` so that no product is rounded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DEC = DecimalType(18, 4)
QTY = DecimalType(19, 4)
SUM_QTY = DecimalType(28, 4)
VALUE = DecimalType(38, 8)


def _s(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S = StringType()
D = DateType()

TABLE_SCHEMAS: dict[str, StructType] = {
    "store_master": _s(("store_code", S), ("store_name", S)),
    "product_file": _s(
        ("barcode", S), ("user_barcode", S), ("category", S), ("sub_category", S), ("item_name", S)
    ),
    "product_stock": _s(("barcode", S), ("sal_barcode", S), ("cpu", DEC), ("mrp", DEC)),
    "purchase_rcv_details": _s(
        ("challan_no", S), ("txn_date", D), ("store_code", S), ("barcode", S), ("sal_barcode", S),
        ("cpu", DEC), ("mrp", DEC), ("pur_qty", DEC), ("status", S),
    ),
    "purchase_return_details": _s(
        ("challan_no", S), ("txn_date", D), ("store_code", S), ("barcode", S), ("sal_barcode", S),
        ("cpu", DEC), ("mrp", DEC), ("rtn_qty", DEC), ("status", S),
    ),
    "store_delivery_details": _s(
        ("challan_no", S), ("txn_date", D), ("delivery_from", S), ("delivery_to", S), ("barcode", S),
        ("sal_barcode", S), ("cpu", DEC), ("mrp", DEC), ("del_qty", DEC), ("status", S),
    ),
    "store_delivery_receive": _s(
        ("challan_no", S), ("txn_date", D), ("delivery_from", S), ("delivery_to", S), ("barcode", S),
        ("sal_barcode", S), ("cpu", DEC), ("mrp", DEC), ("del_qty", DEC), ("rcv_qty", DEC), ("status", S),
    ),
    "sale": _s(
        ("invoice_no", S), ("txn_date", D), ("store_code", S), ("barcode", S), ("sal_barcode", S),
        ("cpu", DEC), ("mrp", DEC), ("sale_qty", DEC), ("rtn_qty", DEC),
    ),
    "store_dml": _s(
        ("challan_no", S), ("txn_date", D), ("store_code", S), ("barcode", S), ("sal_barcode", S),
        ("cpu", DEC), ("mrp", DEC), ("dml_qty", DEC), ("status", S),
    ),
    "inv_tracking_summary": _s(
        ("challan_no", S), ("txn_date", D), ("store_code", S), ("barcode", S), ("sal_barcode", S),
        ("cpu", DEC), ("mrp", DEC), ("adj_qty", DEC),
    ),
    "user_store_access": _s(("user_id", S), ("store_code", S)),
    "user_category_access": _s(("user_id", S), ("category", S)),
    "month_end_balances": _s(
        ("store_code", S), ("barcode", S), ("sal_barcode", S), ("month_end", D), ("closing_qty", QTY),
        ("last_day_qty", QTY), ("sold_qty", QTY), ("moved", BooleanType()),
    ),
    "stock_ages": _s(
        ("store_code", S), ("barcode", S), ("sal_barcode", S), ("state_date", D), ("balance", QTY), ("first_stock_date", D),
        ("last_stock_date", D), ("stock_age_days", LongType()), ("item_age_days", LongType()),
    ),
    "admin_users": _s(("user_id", S)),
    "users": _s(("user_id", S), ("email", S)),
}

SYNC_LOG_SCHEMA = StructType(
    [
        StructField("table_name", S, False),
        StructField("last_synced_date", D, True),
        StructField("last_synced_at", TimestampType(), True),
        StructField("rows_synced", LongType(), True),
    ]
)

MASTERS = ("store_master", "product_file", "product_stock")
FACTS = (
    "purchase_rcv_details",
    "store_delivery_details",
    "store_delivery_receive",
    "store_dml",
    "purchase_return_details",
    "inv_tracking_summary",
    "sale",
)
GRANTS = ("user_store_access", "user_category_access")

# Name of each fact's high-water mark in the sync log, as the refresh job records it.
MARK_NAMES = {
    "purchase_rcv_details": "PurchaseRcvDetails",
    "store_delivery_details": "StoreDeliveryDetails",
    "store_delivery_receive": "StoreDeliveryReceive",
    "store_dml": "StoreDml",
    "purchase_return_details": "PurchaseReturnDetails",
    "inv_tracking_summary": "InvTrackingSummary",
    "sale": "Sale",
}

# Columns the published tables declare NOT NULL.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "store_master": ("store_code", "store_name"),
    "product_file": ("barcode",),
    "product_stock": ("barcode", "sal_barcode"),
    "purchase_rcv_details": ("challan_no", "txn_date", "store_code", "barcode", "sal_barcode", "pur_qty"),
    "purchase_return_details": ("challan_no", "txn_date", "store_code", "barcode", "sal_barcode", "rtn_qty"),
    "store_delivery_details": (
        "challan_no", "txn_date", "delivery_from", "delivery_to", "barcode", "sal_barcode", "del_qty",
    ),
    "store_delivery_receive": (
        "challan_no", "txn_date", "delivery_from", "delivery_to", "barcode", "sal_barcode", "rcv_qty",
    ),
    "sale": ("invoice_no", "txn_date", "store_code", "barcode", "sal_barcode", "sale_qty", "rtn_qty"),
    "store_dml": ("challan_no", "txn_date", "store_code", "barcode", "sal_barcode", "dml_qty"),
    "inv_tracking_summary": ("store_code", "barcode", "sal_barcode", "adj_qty"),
}

# Primary keys of the masters that a refresh checks for repeats.
MASTER_KEYS = {"store_master": "store_code", "product_file": "barcode", "product_stock": "sal_barcode"}


@dataclass(frozen=True)
class SourceSpec:
    """How one table is read from the source system.

    ``source_table`` and ``source_columns`` name the ERP table and its columns in target order;
    ``date_column`` is the source column compared with the cutoff (facts only).
    """

    target: str
    source_table: str
    source_columns: tuple[str, ...]
    date_column: str | None = None

    @property
    def is_fact(self) -> bool:
        return self.date_column is not None


# ERP column names, in the order of the target columns, for each table the refresh copies.
SOURCE_SPECS: dict[str, SourceSpec] = {
    spec.target: spec
    for spec in (
        SourceSpec("store_master", "STORE", ("STORE_CODE", "STORE_NAME")),
        SourceSpec(
            "product_file", "PRODUCT_FILE",
            ("BARCODE", "USER_BARCODE", "category_name", "sub_category_name", "NAME"),
        ),
        SourceSpec("product_stock", "PRODUCT_STOCK", ("BARCODE", "SAL_BARCODE", "SAL_CPU", "SAL_PRICE")),
        SourceSpec(
            "purchase_rcv_details", "PURCHASE_RCV_DETAILS",
            ("MEMO_NO", "PURCHASE_DATE", "STORE_CODE", "BARCODE", "SAL_BARCODE", "PUR_PRICE", "SAL_PRICE",
             "PUR_QTY", "STATUS"),
            "PURCHASE_DATE",
        ),
        SourceSpec(
            "store_delivery_details", "STORE_DELIVERY_DETAILS",
            ("CHALLAN_NO", "DELIVERY_DATE", "STORE_CODE", "DELIVERY_TO", "BARCODE", "SAL_BARCODE", "CPU",
             "SAL_PRICE", "DEL_QTY", "STATUS"),
            "DELIVERY_DATE",
        ),
        SourceSpec(
            "store_delivery_receive", "STOREDELIVERYRECEIVE",
            ("CHALLAN_NO", "RECEIVE_DATE", "STORE_CODE", "DELIVERY_TO", "BARCODE", "SAL_BARCODE", "CPU",
             "SAL_PRICE", "DEL_QTY", "RCV_QTY", "STATUS"),
            "RECEIVE_DATE",
        ),
        SourceSpec(
            "store_dml", "STORE_DML",
            ("REF_NO", "DML_DATE", "STORE_CODE", "BARCODE", "SAL_BARCODE", "CPU", "SAL_PRICE", "DML_QTY",
             "STATUS"),
            "DML_DATE",
        ),
        SourceSpec(
            "purchase_return_details", "PURCHASE_RETURN_DETAILS",
            ("CHALLAN_NO", "RTN_DT", "STORE_CODE", "BARCODE", "SAL_BARCODE", "CPU", "SAL_PRICE", "RTN_QTY",
             "STATUS"),
            "RTN_DT",
        ),
        SourceSpec(
            "inv_tracking_summary", "InvTrackingSummary",
            ("SessionId", "ScanStartDate", "STORE_CODE", "Barcode", "sBarcode", "CPU", "MRP", "AdjQty"),
            "ScanStartDate",
        ),
        SourceSpec(
            "sale", "SALE",
            ("INVOICE_NO", "INVOICE_DT", "STORE_CODE", "BARCODE", "SAL_BARCODE", "CPU", "MRP", "SQTY", "RQTY"),
            "INVOICE_DT",
        ),
    )
}

REPORT_MEASURES = (
    "opening_stock_qty",
    "on_hand_stock_qty",
    "pending_stock_qty",
    "gross_stock_qty",
    "lt_sale_qty",
    "opening_cost_value",
    "on_hand_cost_value",
    "pending_cost_value",
    "gross_cost_value",
    "opening_sal_value",
    "on_hand_sal_value",
    "pending_sal_value",
    "gross_sal_value",
)
QTY_MEASURES = REPORT_MEASURES[:5]
VALUE_MEASURES = REPORT_MEASURES[5:]

STRING_ARRAY = ArrayType(StringType())
BOOL = BooleanType()
