"""Multi-store retail stock analytics on Spark.

The package turns seven movement facts (purchases, transfers sent and received, sales, damage, supplier
returns and stock-count adjustments), three masters and two grant tables into balances, in-transit stock,
stock age, valuation reports and entitlement-scoped lookups, and keeps the tables current with an
all-or-nothing incremental refresh.

Layout:

* ``sources``   -- reading the tables, extracting from a source system and conforming extracts.
* ``functions`` -- column expressions shared by the operators (status tests, list filters, decimals).
* ``operators`` -- pure ``DataFrame -> DataFrame`` building blocks: ledger, balances, ageing,
  valuation, reports, entitlements, data-quality checks and trend summaries.
* ``plans``     -- runnable jobs: one function per report or check taking ``(spark, tables_dir)``,
  the refresh job and the nightly report publisher.
* ``streaming`` -- Structured Streaming jobs that keep balances and sales current as rows arrive.
"""

__all__ = ["schemas"]
