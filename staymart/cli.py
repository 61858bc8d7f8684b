"""Command-line interface: list or run jobs, run the full pipeline on landed files, and migrate or compact tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from staymart.plans import compaction, publish
from staymart.plans.end_to_end import STAGES, SnapshotPipeline
from staymart.registry import JOBS
from staymart.schemas import DATASETS
from staymart.session import start_session
from staymart.sources import deliveries, manifest, tables


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staymart").setLevel(logging.INFO)
    if args.command == "list":
        sys.stdout.write(
            "".join(
                f"{name:36}{inspect.getdoc(job).splitlines()[0]}\n"
                for name, job in JOBS.items()
            )
        )
    elif args.command == "run":
        if (
            args.output_dir
            and "output_dir" not in inspect.signature(JOBS[args.job]).parameters
        ):
            parser.error(
                f"{args.job} keeps no tables of its own; use --save to store its result"
            )
        _run_job(start_session(args.master), args)
    elif args.command == "migrate":
        publish.migrate(
            start_session(args.master), args.csv_folder, args.warehouse
        ).show(50)
    elif args.command == "compact":
        _compact(start_session(args.master), args)
    else:
        if "extract" in args.stages and not (args.manifest and args.landing):
            parser.error("the extract stage needs --manifest and --landing")
        _run_flow(start_session(args.master), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staymart", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="say what each job does")

    run = subparsers.add_parser("run", help="run one job on a folder of input tables")
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "data_dir", help="a folder of input tables, or a warehouse of published ones"
    )
    run.add_argument(
        "--output-dir",
        help="where the job keeps the tables, checkpoints or models it writes",
    )
    run.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing its start",
    )

    snapshots = subparsers.add_parser(
        "snapshots", help="extract, load, register and analyse landed CSV files"
    )
    snapshots.add_argument(
        "folder", help="where the raw files, tables and results are kept"
    )
    snapshots.add_argument(
        "--manifest",
        type=Path,
        help="a YAML or JSON file that lists the expected files",
    )
    snapshots.add_argument("--landing", help="the folder in which files arrive")
    snapshots.add_argument(
        "--database", default="staymart", help="the catalog database to rebuild"
    )
    snapshots.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)

    migrate = subparsers.add_parser(
        "migrate", help="convert published quoted-CSV tables to Parquet and verify them"
    )
    migrate.add_argument(
        "csv_folder",
        help="the folder that holds listings/, calendar/ and reviews/ as CSV",
    )
    migrate.add_argument("warehouse", help="where the Parquet tables go")

    compact = subparsers.add_parser(
        "compact", help="merge the small files of the published tables"
    )
    compact.add_argument(
        "warehouse",
        help="the folder that holds listings/, calendar/ and reviews/ as Parquet",
    )
    compact.add_argument(
        "--target-bytes",
        type=int,
        default=compaction.TARGET_FILE_BYTES,
        help="the size of a full file",
    )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    kwargs = {"output_dir": args.output_dir} if args.output_dir else {}
    result = JOBS[args.job](spark, args.data_dir, **kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(50, truncate=60)


def _run_flow(spark: SparkSession, args: argparse.Namespace) -> None:
    expected_files = (
        manifest.from_settings(spark, _load_settings(args.manifest))
        if args.manifest
        else None
    )
    landed_files = deliveries.scan_folder(spark, args.landing) if args.landing else None
    SnapshotPipeline(spark, args.folder, args.database).run(
        expected_files, landed_files, args.stages
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    for dataset in DATASETS:
        report = compaction.compact(
            tables.get_published_table(spark, args.warehouse, dataset),
            args.target_bytes,
        )
        report.filter("files_after < files_before").selectExpr(
            f"'{dataset.name}' AS dataset", "*"
        ).show(50)


def _load_settings(path: Path) -> dict:
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError:
        raise SystemExit(
            "Reading a YAML manifest needs PyYAML; install it or use a JSON manifest"
        ) from None
    return yaml.safe_load(text)
