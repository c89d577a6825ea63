"""What sales tell: margin by document prices, items bought together and sales missed while out of stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.columns import coalesce_zero, month_start, qty, value
from stockroom.operators.ageing import ITEM, stock_islands
from stockroom.operators.planning import recent_sales
from stockroom.operators.quality import require_unique
from stockroom.schemas import VALUE
from stockroom.sources.extract import collapse_prices
from stockroom.sources.tables import Tables


def gross_margin(t: Tables) -> DataFrame:
    """Revenue, cost and margin per month, store and category at the prices of the sale documents.

    A price missing on a sale row comes from the price feed. Rows that still lack one count in
    ``unpriced_qty`` only; revenue, cost and margin are NULL where no row has both. Unknown items and items
    without a category form one group; a repeated item code raises.

    Sales are totalled per month, store and batch, apart by which prices are missing, before prices are
    looked up: a batch with a large share of the sales brings a few rows per store and month to the joins.
    """
    require_unique([("product_file", t.product_file, "barcode")])
    net = F.col("sale_qty") - F.col("rtn_qty")
    sold = t.sale.groupBy(
        month_start().alias("month"), "store_code", "barcode", "sal_barcode",
        F.col("cpu").isNull().alias("no_cpu"), F.col("mrp").isNull().alias("no_mrp"),
    ).agg(F.sum(net).alias("net"), F.sum(value(net, "mrp")).alias("revenue"), F.sum(value(net, "cpu")).alias("cost"))
    feed = collapse_prices(t.product_stock).select("sal_barcode", "cpu", "mrp")
    both = F.col("revenue").isNotNull() & F.col("cost").isNotNull()
    priced = sold.join(feed, "sal_barcode", "left").withColumns({
        "revenue": F.when(F.col("no_mrp"), value("net", "mrp")).otherwise(F.col("revenue")),
        "cost": F.when(F.col("no_cpu"), value("net", "cpu")).otherwise(F.col("cost")),
    })
    totals = priced.join(t.product_file.select("barcode", "category"), "barcode", "left").groupBy(
        "month", "store_code", "category").agg(
        qty(F.sum("net")).alias("net_qty"),
        F.sum(F.when(both, F.col("revenue"))).cast(VALUE).alias("revenue"),
        F.sum(F.when(both, F.col("cost"))).cast(VALUE).alias("cost_value"),
        coalesce_zero(qty(F.sum(F.when(~both, F.col("net"))))).alias("unpriced_qty"),
    )
    return totals.select("month", "store_code", "category", "net_qty", "revenue", "cost_value",
                         (F.col("revenue") - F.col("cost_value")).cast(VALUE).alias("margin"), "unpriced_qty")


def bought_together(t: Tables, min_invoices: int = 3) -> DataFrame:
    """Pairs of items that share at least ``min_invoices`` invoices, and more of them than by chance.

    ``lift`` is how many times more often the two meet than if customers picked them independently.

    Items on too few invoices are left out before pairs are formed. The ``min_invoices - 1`` longest invoices
    form no pairs either: a pair that counts is also on a shorter invoice. Each item remembers which of the
    longest it is on, and these are added to its pairs' counts, so one huge invoice costs no square of its length.
    """
    lines = t.sale.filter("sale_qty > 0").select("invoice_no", "barcode").distinct()
    lengths = lines.groupBy("invoice_no").count()
    total = lengths.agg(F.count("*")).scalar()
    longest = lengths.orderBy(F.desc("count"), "invoice_no").limit(min_invoices - 1).agg(F.collect_list("invoice_no")).scalar()
    is_long = F.array_contains(longest, F.col("invoice_no"))
    items = lines.groupBy("barcode").agg(
        F.count("*").alias("n"), F.collect_set(F.when(is_long, F.col("invoice_no"))).alias("long"),
    ).filter(F.col("n") >= min_invoices)
    short = lines.filter(~is_long).join(items, "barcode")
    a, b = (short.select("invoice_no", *[F.col(c).alias(f"{c}_{side}") for c in ("barcode", "n", "long")]) for side in "ab")
    pairs = a.join(b, "invoice_no").filter("barcode_a < barcode_b").groupBy(
        F.col("barcode_a").alias("item_a"), F.col("barcode_b").alias("item_b")).agg(
        (F.count("*") + F.max(F.size(F.array_intersect("long_a", "long_b")))).alias("invoices"),
        F.max("n_a").alias("invoices_a"), F.max("n_b").alias("invoices_b"))
    wide = "decimal(19,0)"  # products of two counts can exceed a bigint
    met = F.col("invoices").cast(wide) * total.cast(wide)
    chance = F.col("invoices_a").cast(wide) * F.col("invoices_b").cast(wide)
    return pairs.filter((F.col("invoices") >= min_invoices) & (met > chance)).withColumn(
        "lift", met.cast("double") / chance.cast("double"))


def stockout_losses(t: Tables, as_of, days: int = 364, min_days: int = 28) -> DataFrame:
    """Units each store probably failed to sell in the last ``days`` days because an item was out of stock.

    An item is taken to sell on missing days as it did on days in stock. Days before it first came into stock
    don't count, nor do items with fewer than ``min_days`` days in stock.

    Sales are totalled per day and meet the stock periods inside the partitioning by store and item.
    """
    last = F.lit(as_of).cast("date")
    first = F.date_sub(last, days - 1)
    sales = recent_sales(t, as_of, days).groupBy(*ITEM, "txn_date").agg(F.sum("net").alias("net"))
    islands = stock_islands(t, as_of)
    during = [islands[c] == sales[c] for c in ITEM] + [sales["txn_date"].between(islands["island_start"], islands["island_end"])]
    per_island = islands.join(sales, during, "left").groupBy(
        *[islands[c] for c in ITEM], "island_start", "island_end").agg(F.sum("net").alias("sold"))
    in_window = F.greatest(F.datediff("island_end", F.greatest("island_start", first)) + 1, F.lit(0))
    items = per_island.groupBy(*ITEM).agg(
        F.sum(in_window).cast("bigint").alias("in_stock_days"),
        F.min("island_start").alias("since"), qty(F.sum("sold")).alias("sold_qty"))
    known_days = F.datediff(last, F.greatest("since", first)) + 1
    return items.select(
        *ITEM, "in_stock_days", (known_days - F.col("in_stock_days")).cast("bigint").alias("out_days"), "sold_qty",
    ).filter((F.col("in_stock_days") >= min_days) & (F.col("out_days") > 0) & (F.col("sold_qty") > 0)).withColumn(
        "lost_qty", F.col("sold_qty").cast("double") / F.col("in_stock_days") * F.col("out_days"))
