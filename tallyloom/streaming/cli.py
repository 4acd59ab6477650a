"""Command line for the streaming jobs: process what has arrived, then stop.

    python -m tallyloom.streaming.cli heavy_callers --source /in/calls \\
        --checkpoint /ckpt/heavy --result /out/heavy
    python -m tallyloom.streaming.cli salary_upsert --source /in/salary \\
        --checkpoint /ckpt/salary --result /out/salary --rejects /out/salary_short
    python -m tallyloom.streaming.cli ingest_pos --source /in/pos \\
        --checkpoint /ckpt/pos --result /out/sales --rejects /out/sales_rejected

On a cluster, submit this file with ``spark-submit --py-files tallyloom.zip``. Run it on a
schedule: each run takes only the files that arrived since the last one. Keep the
same checkpoint folder for a job; a new folder starts it from the beginning
and needs a new result folder.
"""

from __future__ import annotations

import argparse

from tallyloom.session import build_session
from tallyloom.streaming import jobs

UPSERTS = ("salary_upsert", "store_master_upsert")
INGESTS = {"ingest_quotes": "quotes", "ingest_pos": "pos"}


def main(argv: list[str] | None = None) -> None:
    names = sorted({*jobs.RUNNING, *INGESTS})
    parser = argparse.ArgumentParser(prog="tallyloom.streaming.cli",
                                     description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=names)
    parser.add_argument("--source", required=True)
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--result", required=True)
    parser.add_argument("--rejects")
    parser.add_argument("--files-per-batch", type=int, default=jobs.FILES_PER_BATCH)
    parser.add_argument("--format", choices=["parquet", "text"], default="parquet",
                        help="line tables (default) or plain text files, for running totals")
    args = parser.parse_args(argv)
    needs_rejects = args.job in UPSERTS or args.job in INGESTS
    if needs_rejects and not args.rejects:
        parser.error(f"{args.job} needs --rejects")
    if args.format == "text" and needs_rejects:
        parser.error(f"{args.job} orders or deduplicates by line position and needs line tables")
    spark = build_session()
    if args.job in INGESTS:
        jobs.run_incremental_ingest(spark, INGESTS[args.job], args.source, args.checkpoint,
                                    args.result, args.rejects, args.files_per_batch)
    elif args.job in UPSERTS:
        jobs.run_lookup_upsert(spark, args.job, args.source, args.checkpoint, args.result,
                               args.rejects, args.files_per_batch)
    else:
        jobs.run_running_aggregate(spark, args.job, args.source, args.checkpoint, args.result,
                                   args.files_per_batch, args.format)


if __name__ == "__main__":
    main()
