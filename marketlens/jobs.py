"""Command-line jobs: load and validate inputs, export churn scores, run streams.

    python -m marketlens.jobs load   --input DIR --output DIR [--format csv]
    python -m marketlens.jobs score  --input DIR --output DIR
    python -m marketlens.jobs stream NAME --source PATH --state DIR [--every "1 minute"]
    python -m marketlens.jobs query  NAME --input DIR --output DIR

``load`` writes the typed customer, price, registration and respondent
tables with their quarantines and prints the row report. ``score`` fits (or
reuses) the churn forest, writes the test customers' scores as a headed CSV
and prints the confusion matrix and metrics. ``stream`` keeps a streaming job
running on arriving files (or, without ``--every``, processes what is there
and stops). ``query`` runs one query function and writes its result as
parquet.
"""

from __future__ import annotations

import argparse
import importlib
import json
import os

from marketlens.session import build_session

STREAMS = {
    "registration_year_counts": "start_registration_year_counts",
    "daily_registrations": "start_daily_registrations",
    "survey_daily_submissions": "start_survey_daily_submissions",
    "survey_attribute_shares": "start_survey_attribute_shares",
    "price_month_means": "start_price_month_means",
}

QUERY_MODULES = ["churn_profile", "churn_features", "churn_model", "market", "states", "survey",
                 "survey_models"]


def load(spark, input_dir: str, output_dir: str, file_format: str = "parquet") -> dict:
    """Write the typed tables and quarantines of all raw inputs and report their rows.

    Each input is a file or folder named after its table, ending in
    ``.parquet`` or, as headed text, in ``.csv``. CSV records that don't fit
    their table are written to ``NAME_bad_records`` with their text.
    """
    from marketlens import sources
    from marketlens.sources import loaders

    report = {}
    for source, name, loader in (
            ("accounts", "accounts", loaders.load_accounts_from),
            ("price_history", "price_history", loaders.load_price_history_from),
            ("registrations", "registrations", loaders.load_registrations_from),
            ("survey_answers", "respondents", loaders.load_survey_from)):
        report[name] = {"source": source, "bad_records": 0}
        if file_format == "csv":
            delivered = sources.import_csv(spark, os.path.join(input_dir, f"{source}.csv"),
                                           sources.SCHEMAS[source])
            raw, bad = delivered.valid, os.path.join(output_dir, f"{source}_bad_records")
            sources.write_table(delivered.quarantine, bad)
            report[name]["bad_records"] = spark.read.parquet(bad).count()
        else:
            raw = sources.read_table(spark, input_dir, source)
        loaded = loader(raw)
        loaded.write(output_dir, name)
        written = spark.read.parquet(os.path.join(output_dir, name)).count()
        quarantined = spark.read.parquet(os.path.join(output_dir, f"{name}_quarantine")).count()
        report[name].update(rows=written, quarantined=quarantined)
        if loaded.stats:
            report[name].update(sources.registration_load_report(loaded))
    return report


def find_query(name: str):
    if name.endswith("_stream"):
        return getattr(importlib.import_module("marketlens.streaming.jobs"), name)
    for module in QUERY_MODULES:
        mod = importlib.import_module(f"marketlens.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens.jobs")
    sub = parser.add_subparsers(dest="command", required=True)
    p_load = sub.add_parser("load")
    p_load.add_argument("--input", required=True)
    p_load.add_argument("--output", required=True)
    p_load.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    p_score = sub.add_parser("score")
    p_score.add_argument("--input", required=True)
    p_score.add_argument("--output", required=True)
    p_stream = sub.add_parser("stream")
    p_stream.add_argument("name", choices=sorted(STREAMS))
    p_stream.add_argument("--source", required=True)
    p_stream.add_argument("--state", required=True)
    p_stream.add_argument("--every")
    p_query = sub.add_parser("query")
    p_query.add_argument("name")
    p_query.add_argument("--input", required=True)
    p_query.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "load":
        print(json.dumps(load(spark, args.input, args.output, args.format)))
    elif args.command == "score":
        from marketlens.plans import churn_model
        print(json.dumps(churn_model.export_scores(spark, args.input, args.output)))
    elif args.command == "stream":
        from marketlens.streaming import jobs
        trigger = {"processingTime": args.every} if args.every else None
        for q in getattr(jobs, STREAMS[args.name])(spark, args.source, args.state,
                                                   trigger=trigger):
            q.awaitTermination()
    else:
        find_query(args.name)(spark, args.input).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
