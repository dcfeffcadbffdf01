"""Command line: ingest raw files, or run the whole analysis.

    python -m labmu ingest OUT_DATA_DIR --mappings m.csv --qc 'qc/*.xlsx' --eqa eqa/ ...
    python -m labmu run DATA_DIR OUT_DIR [--min-count 10] [--master local[8]]
    python -m labmu documents DATA_DIR OUT_DIR [--template standard]
"""

from __future__ import annotations

import argparse

from labmu.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="labmu", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: the session's)")
    commands = parser.add_subparsers(dest="command", required=True)

    ingest = commands.add_parser("ingest", help="raw files -> Parquet data folder")
    ingest.add_argument("out_dir")
    for flag in ("mappings", "qc", "eqa", "exclusions", "analyte-info", "targets", "requests", "templates"):
        ingest.add_argument(f"--{flag}")

    run = commands.add_parser("run", help="data folder -> every table and report")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    run.add_argument("--min-count", type=int, default=10)

    docs = commands.add_parser("documents", help="requests and a template -> rendered documents")
    docs.add_argument("data_dir")
    docs.add_argument("out_dir")
    docs.add_argument("--template", default="standard")

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.command == "ingest":
        from labmu.plans.ingest import RawInputs, ingest_raw_inputs

        raw = RawInputs(mappings_csv=args.mappings, qc_workbooks=args.qc, eqa_folder=args.eqa,
                        exclusions_csv=args.exclusions, analyte_info_csv=args.analyte_info,
                        targets_workbook=args.targets, doc_requests_csv=args.requests,
                        templates=args.templates)
        print("ingested:", ", ".join(ingest_raw_inputs(spark, raw, args.out_dir)))
    elif args.command == "documents":
        from labmu.plans.document_jobs import render_documents

        rendered = render_documents(spark, args.data_dir, args.template, args.out_dir)
        print(f"rendered {rendered.count()} documents into {args.out_dir}")
    else:
        from labmu.plans.full_run import run_analysis

        rows = run_analysis(spark, args.data_dir, args.out_dir, args.min_count)
        print(f"graded {rows.count()} measurands; reports in {args.out_dir}")
    spark.stop()


if __name__ == "__main__":
    main()
