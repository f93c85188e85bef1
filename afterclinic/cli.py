"""The command line: list the queries, run one, or operate the stored tables."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from afterclinic.catalog import QUERIES, SUBJECTS
from afterclinic.jobs.closure_history import upsert_closure_run
from afterclinic.jobs.extract_load import load_activity_extracts
from afterclinic.jobs.hourly_catalog import (
    hourly_catalog_table,
    publish_to_catalog,
    refresh_catalog,
    diff_revisions,
)
from afterclinic.jobs.hourly_history import merge_late_loads, publish_months
from afterclinic.jobs.panel_release import study_panel_release
from afterclinic.jobs.purge import ExtractStore
from afterclinic.jobs.rollout_waves import rollout_wave_assignment
from afterclinic.session import local_session
from afterclinic.sources.extracts import Extracts
from afterclinic.sources.schemas import COLUMNS, FEEDS
from afterclinic.sources.stored import StoredTable
from afterclinic.sources.views import publish_view
from afterclinic.streaming.runner import Pace
from afterclinic.study import PILOT, Period, Study


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit code."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        print(f"afterclinic: {error}", file=sys.stderr)
        return 1
    return 0


def _list(_: argparse.Namespace) -> None:
    for subject, queries in SUBJECTS.items():
        print(subject)
        for query in queries:
            print(f"  {query.__name__:34}{inspect.getdoc(query).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    query = QUERIES[args.query]
    study = Study(args.as_of, args.pilot_start, *args.observed)
    trigger = Pace(interval=args.follow)
    options = {
        "study": study,
        "output": args.output,
        "panel": args.panel,
        "pace": trigger,
    }
    query_params = inspect.signature(query).parameters
    result = query(
        spark, args.source, **{k: v for k, v in options.items() if k in query_params}
    )
    if args.output and "output" not in query_params:
        table = StoredTable(spark, args.output)
        table.replace(result)
        result = table.read()
    result.show(truncate=40)


def _check(args: argparse.Namespace) -> None:
    Extracts(_get_session(args), args.source).validate(
        name for name in COLUMNS if name not in FEEDS
    )
    print("The extracts have their declared columns, types and keys.")


def _upsert_closure(args: argparse.Namespace) -> None:
    upsert_closure_run(
        _get_session(args), args.source, args.output, Study(as_of=args.as_of)
    )


def _publish(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    months = Period.of_months(args.first_month, args.last_month)
    if args.table:
        table = hourly_catalog_table(spark, args.table, args.output)
        published = publish_to_catalog(table, args.source, months, restate=args.restate)
    else:
        published = publish_months(
            spark, args.source, args.output, months, restate=args.restate
        )
    print(
        "Published:",
        ", ".join(f"{month:%Y-%m}" for month in published) or "nothing new",
    )


def _refresh(args: argparse.Namespace) -> None:
    table = hourly_catalog_table(_get_session(args), args.table, args.output)
    months = Period.of_months(args.first_month, args.last_month)
    for month, outcome in refresh_catalog(table, args.source, months).items():
        print(f"{month:%Y-%m}: {outcome}")


def _revisions(args: argparse.Namespace) -> None:
    table = hourly_catalog_table(
        SparkSession.builder.getOrCreate(), args.table, args.output
    )
    counts = (
        diff_revisions(table, args.month)
        .groupBy("edition", "change_kind")
        .count()
        .collect()
    )
    for edition in table.editions(args.month):
        changes = [
            f"{kind} {n}"
            for number, kind, n in sorted(counts)
            if number == edition.number
        ]
        print(edition.number, edition.name, *changes, sep="  ")


def _revert(args: argparse.Namespace) -> None:
    table = hourly_catalog_table(
        SparkSession.builder.getOrCreate(), args.table, args.output
    )
    print(f"{args.month:%Y-%m} is read from edition {table.revert(args.month)} again.")


def _merge_late(args: argparse.Namespace) -> None:
    changes = merge_late_loads(_get_session(args), args.source, args.output, args.month)
    changes.groupBy("change_kind").count().show()


def _load(args: argparse.Namespace) -> None:
    totals = load_activity_extracts(_get_session(args), args.source, args.output)
    totals.orderBy("loaded_on", "status", ascending=[False, True]).show()


def _release(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    secret = args.secret_file.read_text(encoding="utf-8").strip()
    options = {
        "min_group": args.min_group,
        "study": Study(args.as_of),
        "output": args.output,
    }
    study_panel_release(spark, args.source, secret=secret, **options)
    StoredTable(spark, f"{args.output}/masking").read().show()


def _assign_waves(args: argparse.Namespace) -> None:
    spark = _get_session(args)
    options = {"waves": args.waves, "seed": args.seed, "output": args.output}
    rollout_wave_assignment(spark, args.source, study=Study(args.as_of), **options)
    StoredTable(spark, f"{args.output}/balance").read().orderBy("wave").show()


def _store(args: argparse.Namespace) -> None:
    ExtractStore(_get_session(args), args.output).copy_from(args.source, args.buckets)


def _purge(args: argparse.Namespace) -> None:
    store = ExtractStore(SparkSession.builder.getOrCreate(), args.store)
    store.purge(
        filter(None, args.ids_file.read_text(encoding="utf-8").splitlines())
    ).show()
    print(
        f"The superseded files are in {store.history}. They still hold the erased rows."
    )


def _view(args: argparse.Namespace) -> None:
    publish_view(StoredTable(SparkSession.builder.getOrCreate(), args.table), args.name)


def _get_session(args: argparse.Namespace) -> SparkSession:
    return local_session() if args.local else SparkSession.builder.getOrCreate()


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="afterclinic", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the queries").set_defaults(command=_list)

    def add_spark_command(
        name: str, command: Callable, help_text: str, writes: bool = True
    ):
        sub = commands.add_parser(name, help=help_text, description=help_text)
        sub.set_defaults(command=command)
        sub.add_argument("--source", required=True, help="the folder to read")
        if writes:
            sub.add_argument("--output", required=True, help="the table's folder")
        sub.add_argument(
            "--local", action="store_true", help="tune Spark for this one machine"
        )
        return sub

    date_options = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    as_of_options = {"default": date.today(), "help": "default: today", **date_options}
    add_spark_command(
        "check", _check, "check the extracts' columns, types and keys", writes=False
    )

    run = add_spark_command(
        "run", _run, "run a query and show its first rows", writes=False
    )
    run.add_argument("--output", help="the folder in which to store the result")
    run.add_argument("query", choices=QUERIES, metavar="query")
    run.add_argument("--as-of", **as_of_options)
    run.add_argument(
        "--pilot-start",
        default=PILOT.pilot_start,
        help="default: %(default)s",
        **date_options,
    )
    run.add_argument(
        "--observed",
        nargs=2,
        default=[PILOT.observed_from],
        help="the first and last day of trend and pilot analyses; default: from"
        f" {PILOT.observed_from} through the last Saturday before the as-of date",
        **date_options,
    )
    run.add_argument(
        "--panel", help="the output folder of an earlier provider_week_panel run"
    )
    run.add_argument(
        "--follow", metavar="INTERVAL", help="keep a stream running: '10 minutes'"
    )

    publish = add_spark_command(
        "publish", _publish, "publish months to the permanent hourly table"
    )
    publish.add_argument("first_month", type=_month, help="YYYY-MM")
    publish.add_argument(
        "last_month", type=_month, nargs="?", help="default: the first month"
    )
    publish.add_argument(
        "--restate", action="store_true", help="redo months that are published"
    )
    publish.add_argument(
        "--table", help="publish to this table of the catalog, in editions"
    )

    refresh = add_spark_command(
        "refresh", _refresh, "restate the catalog's months whose log changed"
    )
    refresh.add_argument("first_month", type=_month, help="YYYY-MM")
    refresh.add_argument(
        "last_month", type=_month, nargs="?", help="default: the first month"
    )
    refresh.add_argument(
        "--table", required=True, help="the table's name in the catalog"
    )

    for name, command, help_text in (
        (
            "revisions",
            _revisions,
            "list a month's editions and count the rows that each changed",
        ),
        ("revert", _revert, "take back a month's restatement in the catalog"),
    ):
        sub = commands.add_parser(name, help=help_text)
        sub.set_defaults(command=command)
        sub.add_argument("month", type=_month, help="YYYY-MM")
        sub.add_argument(
            "--table", required=True, help="the table's name in the catalog"
        )
        sub.add_argument("--output", required=True, help="the folder of its editions")

    merge = add_spark_command(
        "merge-late", _merge_late, "merge late log rows into a published month"
    )
    merge.add_argument("month", type=_month, help="YYYY-MM")

    upsert = add_spark_command(
        "upsert-closure", _upsert_closure, "add one run to the closure history"
    )
    upsert.add_argument("--as-of", **as_of_options)

    add_spark_command(
        "load", _load, "load new comma-separated log extracts into a typed table"
    )

    release = add_spark_command(
        "release", _release, "release the panel under pseudonyms"
    )
    release.add_argument(
        "--secret-file", required=True, type=Path, help="holds the private secret"
    )
    release.add_argument(
        "--min-group", type=int, default=5, help="default: %(default)s"
    )
    release.add_argument("--as-of", **as_of_options)

    waves = add_spark_command(
        "assign-waves", _assign_waves, "randomize providers into rollout waves"
    )
    waves.add_argument("--seed", type=int, required=True)
    waves.add_argument("--waves", type=int, default=4, help="default: %(default)s")
    waves.add_argument("--as-of", **as_of_options)

    store = add_spark_command(
        "store", _store, "copy the extracts to a store that can be purged"
    )
    store.add_argument(
        "--buckets", type=int, default=16, help="per table; default: %(default)s"
    )

    purge = commands.add_parser(
        "purge", help="erase providers from a store of the extracts"
    )
    purge.set_defaults(command=_purge)
    purge.add_argument("store", help="the store's folder")
    purge.add_argument(
        "--ids-file", required=True, type=Path, help="one provider id per line"
    )

    view = commands.add_parser(
        "view", help="point a view of the catalog at a stored table"
    )
    view.set_defaults(command=_view)
    view.add_argument("table", help="the table's folder")
    view.add_argument("name", help="the view's name, such as reports.hourly_activity")
    return parser
