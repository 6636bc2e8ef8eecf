"""The command-line stages, driven in-process on the small tables."""

from __future__ import annotations

import tempfile

from reviewlake.__main__ import main


def test_stages_run_in_order(spark, small, capsys):
    out = tempfile.mkdtemp(prefix="reviewlake-cli-")
    bronze = f"{small}/bronze_reviews.parquet"
    assert main(["transform", "--bronze", bronze, "--out", f"{out}/lake"]) == 0
    assert main(["gold", "--silver", f"{out}/lake/silver", "--out", f"{out}/gold"]) == 0
    assert main(["quality", "--bronze", bronze, "--silver", f"{out}/lake/silver", "--out", f"{out}/q"]) == 0
    assert main(["analysis", "--silver", f"{out}/lake/silver"]) == 0
    assert main(["summary", "--silver", f"{out}/lake/silver", "--out", f"{out}/summary"]) == 0
    assert main(["train", "--silver", f"{out}/lake/silver", "--out", f"{out}/train", "--min-year", "2020"]) == 0
    assert main(["predict", "--model", f"{out}/train/model", "--input", bronze, "--out", f"{out}/pred"]) == 0
    assert spark.read.parquet(f"{out}/pred").count() == spark.read.parquet(bronze).count()
    assert "passed" in capsys.readouterr().out


def test_ingest_and_whole_run(spark, small, capsys):
    out = tempfile.mkdtemp(prefix="reviewlake-cli-")
    lines = f"{small}/landing_lines.parquet"
    assert main(["ingest", "--lines", lines, "--out", f"{out}/ingest"]) == 0
    assert main(["run", "--lines", lines, "--bronze", f"{small}/bronze_reviews.parquet", "--out", f"{out}/run"]) == 0
    printed = capsys.readouterr().out
    assert "train" in printed and "failed" not in printed.split("train")[-1].splitlines()[0]
