"""Run a stage from the command line.

    python -m reviewlake ingest    --lines PATH --out DIR
    python -m reviewlake run       --lines PATH [--bronze PATH] --out DIR
    python -m reviewlake transform --bronze PATH --out DIR [--json]
    python -m reviewlake gold      --silver DIR --out DIR
    python -m reviewlake quality   --bronze PATH --silver DIR --out DIR
    python -m reviewlake analysis  --silver DIR
    python -m reviewlake summary   --silver DIR --out DIR
    python -m reviewlake train     --silver DIR --out DIR [--min-year N] [--max-rows N]
    python -m reviewlake predict   --model DIR --input PATH --out DIR

``--lines`` is Parquet of delivered lines (file_name, landed_at, line_no,
line).  ``--bronze`` is Parquet in the bronze schema, or JSON Lines files
with ``--json``.  The session is taken from the environment (``spark-submit`` or
``getOrCreate``); ``spark.checkpoint.dir`` should name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from reviewlake import session
from reviewlake.plans import jobs
from reviewlake.schemas import BRONZE_SCHEMA, conform
from reviewlake.sources import catalog, jsonl, landing, sinks


def _bronze(spark, path: str, is_json: bool):
    if is_json:
        return jsonl.read_jsonl(spark, path).select(*BRONZE_SCHEMA.fieldNames())
    return conform(spark.read.parquet(path), BRONZE_SCHEMA)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reviewlake", description=__doc__.split("\n\n")[0])
    stages = parser.add_subparsers(dest="stage", required=True)
    helps = {
        "ingest": "preflight delivered files, land those that pass, record manifests",
        "run": "ingest, register, transform, gate, analyse and train, stopping at a failure",
        "transform": "validate, quarantine, deduplicate and write partitioned silver",
        "gold": "write the six gold datasets from silver",
        "quality": "write the quality report; exit with an error if it fails",
        "analysis": "answer the four business questions in SQL",
        "summary": "write summary statistics and the rating histogram",
        "train": "train, evaluate and save the sentiment model",
        "predict": "score a Parquet dataset with a saved model",
    }
    for name, text in helps.items():
        p = stages.add_parser(name, help=text, description=text)
        if name in ("ingest", "run"):
            p.add_argument("--lines", required=True)
        if name in ("transform", "quality", "run"):
            p.add_argument("--bronze", required=(name != "run"))
            p.add_argument("--json", action="store_true")
        if name in ("gold", "quality", "analysis", "summary", "train"):
            p.add_argument("--silver", required=True)
        if name == "predict":
            p.add_argument("--model", required=True)
            p.add_argument("--input", required=True)
        if name != "analysis":
            p.add_argument("--out", required=True)
        if name == "train":
            p.add_argument("--min-year", type=int, default=2023)
            p.add_argument("--max-rows", type=int, default=50_000)
    args = parser.parse_args(argv)

    spark = session.builder(f"reviewlake-{args.stage}").getOrCreate()
    session.checkpoint_root(spark)
    if args.stage == "ingest":
        out = args.out.rstrip("/")
        report, landed, manifests = landing.ingest_report(spark.read.parquet(args.lines))
        landing.write_landed(landed, f"{out}/bronze_zone")
        sinks.write_json(manifests, f"{out}/manifests", mode="append")
        result = report
    elif args.stage == "run":
        bronze = _bronze(spark, args.bronze, args.json) if args.bronze else None
        result = jobs.full_run(spark, spark.read.parquet(args.lines), bronze, args.out)
    elif args.stage == "transform":
        out = args.out.rstrip("/")
        result = jobs.bronze_to_silver(
            spark, _bronze(spark, args.bronze, args.json), f"{out}/silver", f"{out}/quarantine", f"{out}/job_history"
        )
    elif args.stage == "gold":
        result = jobs.gold_marts(spark, jobs.read_silver(spark, args.silver), args.out)
    elif args.stage == "quality":
        result = jobs.quality_gate(
            spark, _bronze(spark, args.bronze, args.json), jobs.read_silver(spark, args.silver), args.out
        )
    elif args.stage == "analysis":
        catalog.register_views(spark, cleaned_reviews=jobs.read_silver(spark, args.silver))
        result = jobs.business_insights(spark, "cleaned_reviews")
    elif args.stage == "summary":
        result = jobs.summary_stats_report(spark, jobs.read_silver(spark, args.silver), args.out)
    elif args.stage == "train":
        settings = jobs.TrainingSettings(min_year=args.min_year, max_rows=args.max_rows)
        result = jobs.training_run(spark, jobs.read_silver(spark, args.silver), args.out, settings).summary
    else:
        result = jobs.batch_predict(args.model, conform(spark.read.parquet(args.input), BRONZE_SCHEMA), args.out)
        result = result.groupBy("prediction").count()
    result.show(truncate=False)
    if args.stage == "run" and result.where("status = 'failed'").count() > 0:
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
