"""The command-line runner writes a job's result as Parquet."""

import pytest
from pyspark.errors import AnalysisException

from builders import data_dir
from stockroom.__main__ import main


def test_cli_writes_a_report(spark, scratch_dir):
    out = f"{scratch_dir}/store_report"
    assert main(["store_report", data_dir("sf0.001"), out, "--as-of", "2026-06-30", "--always-list", "700000001"]) == 0
    written = spark.read.parquet(out)
    assert written.count() > 0 and "on_hand_stock_qty" in written.columns


def test_cli_keeps_what_is_in_the_output_folder(spark, scratch_dir):
    out = f"{scratch_dir}/taken"
    spark.range(3).write.parquet(out)
    with pytest.raises(AnalysisException):
        main(["all_stores", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == 3


def test_cli_rejects_unknown_jobs_and_options(scratch_dir):
    with pytest.raises(SystemExit):
        main(["no_such_job", data_dir("sf0.001"), f"{scratch_dir}/x"])
    with pytest.raises(SystemExit):
        main(["all_stores", data_dir("sf0.001"), f"{scratch_dir}/x", "--as-of", "2026-06-30"])
