"""Command-line interface. See ``python -m playlake --help``."""

from __future__ import annotations

import inspect
import logging
import os
import textwrap
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from playlake.functions.football import BIG_PLAY_YARDS, SPECIAL_TEAMS_TYPES
from playlake.jobs import compact, convert, pulls, stages
from playlake.jobs.aggregate import load_stats, write_stats
from playlake.jobs.validate import check_load, validate
from playlake.operators import previews, reports
from playlake.operators.game_stats import compute_team_game_stats
from playlake.operators.ingest import SEASONS
from playlake.plans.catalog import QUERIES
from playlake.session import get_session
from playlake.sources import landing
from playlake.sources.lake import Lake
from playlake.sources.source_api import SourceApi
from playlake.sources.tables import read_raw_files, read_teams, stream_plays
from playlake.streaming import activity, current, double_pulls
from playlake.streaming.convert import start_conversion
from playlake.streaming.runs import few_listing_tasks

log = logging.getLogger(__name__)

TOKEN_VARIABLE = "PLAYLAKE_API_TOKEN"

STREAMS = {
    "conversion": start_conversion,
    "latest-plays": current.start_latest_plays,
    "team-game-stats": current.start_team_game_stats,
    "scoreboard": current.start_scoreboard,
    "play-windows": activity.start_play_windows,
    "game-sessions": activity.start_game_sessions,
    "double-pulls": double_pulls.start_matching,
}

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        print(_describe_queries())
        return 0
    with _configure_logging(args.log_file):
        try:
            spark = get_session(f"playlake {args.command}", dict(args.conf))
        except Exception:
            log.exception("The Spark session could not start")
            if args.action in (_run, _update, _ingest):
                print(stages.session_failure_summary())
            return 1
        return args.action(spark, args) or 0


@contextmanager
def _configure_logging(log_file: str | None) -> Iterator[None]:
    """Log to the console, and also to ``log_file`` if given."""
    package_logger = logging.getLogger("playlake")
    package_logger.setLevel(logging.INFO)
    handlers: list[logging.Handler] = [logging.StreamHandler()]
    if log_file:
        handlers.append(logging.FileHandler(log_file, encoding="utf-8"))
    for handler in handlers:
        handler.setFormatter(logging.Formatter("%(asctime)s %(levelname)s %(message)s"))
        package_logger.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            package_logger.removeHandler(handler)
            handler.close()


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the landing area from the raw_files table."""
    print(
        f"{landing.land_files(read_raw_files(spark, args.tables), args.storage)} files restored"
    )


def _run(spark: SparkSession, args: Namespace, skip: Sequence[str] = ()) -> int:
    """Ingest, convert and aggregate; the exit code is 1 if any stage failed."""
    summary = stages.run_stages(
        spark,
        args.storage,
        args.tables,
        args.run_no,
        _build_source_api(args),
        skip,
        args.seasons,
    )
    print(summary)
    return summary.exit_code


def _update(spark: SparkSession, args: Namespace) -> int:
    """Like run, but convert and aggregate incrementally; use a new run number each time."""
    summary = stages.run_update(
        spark,
        args.storage,
        args.tables,
        args.run_no,
        _build_source_api(args),
        args.seasons,
    )
    print(summary)
    return summary.exit_code


def _build_source_api(args: Namespace) -> SourceApi | None:
    if not args.source_url:
        return None
    return SourceApi(args.source_url, os.environ.get(TOKEN_VARIABLE), args.connections)


def _ingest(spark: SparkSession, args: Namespace) -> int:
    """Run stage 1 only: ingest missing pulls into the landing area."""
    return _run(spark, args, skip=(stages.CONVERT, stages.AGGREGATE))


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Run stage 2 only: convert the raw files, then verify the processed table."""
    convert.convert(spark, args.storage, args.season)
    convert.verify_processed_table(spark, args.storage).show(args.rows)


def _aggregate(spark: SparkSession, args: Namespace) -> None:
    """Run stage 3 only: write the team-game statistics and show the league averages."""
    stats = compute_team_game_stats(
        args.storage.read_processed(spark),
        deduplicate=args.deduplicate,
        exclude_types=SPECIAL_TEAMS_TYPES if args.no_special_teams else (),
        teams=(
            read_teams(spark, args.tracked_in).where("tracked")
            if args.tracked_in
            else None
        ),
        big_play_yards=args.big_play_yards,
    )
    write_stats(stats, args.storage)
    stored_stats = args.storage.read_stats(spark)
    previews.preview_stats(stored_stats).show(truncate=False)
    reports.league_averages(stored_stats).show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in each week partition of the processed table."""
    compact.compact(spark, args.storage, args.target_bytes).show(args.rows)


def _build_plays(spark: SparkSession, args: Namespace) -> None:
    """Append newly landed files to the plays table, which the named queries read."""
    files = landing.read_files(spark, args.storage)
    convert.append_to_plays_table(files, read_teams(spark, args.tables), args.storage)


def _validate(spark: SparkSession, args: Namespace) -> int:
    """Write and show the data-quality report and checks; the exit code is 1 if any check fails."""
    files = landing.read_files(spark, args.storage)
    report = validate(files, args.storage)
    report.show(vertical=True)
    checks = check_load(files, report, args.storage)
    checks.orderBy("check").show(truncate=False)
    return int(not checks.where("NOT passed").isEmpty())


def _report(spark: SparkSession, args: Namespace) -> None:
    """Show the six reports, or run custom SQL against the stats view."""
    stats = load_stats(spark, args.storage, args.team, args.season)
    if args.sql:
        spark.sql(args.sql).show(args.rows, truncate=False)
        return
    for number, report in reports.REPORTS.items():
        print(f"{number}. {report.__doc__}")
        report(stats).show(args.rows, truncate=False)


def _show_raw(spark: SparkSession, args: Namespace) -> None:
    """Show the first plays of one landed pull."""
    preview_df = pulls.preview_pull(
        spark, args.storage, args.season, args.week, args.team
    )
    if preview_df is not None:
        preview_df.show(truncate=False, vertical=True)


def _show_schema(spark: SparkSession, args: Namespace) -> int:
    """Show one landed pull with its inferred schema; useful as a storage smoke test."""
    pull_df = pulls.read_pull_with_inferred_schema(
        spark, args.storage, args.season, args.week, args.team
    )
    if pull_df is None:
        return 1
    pull_df.printSchema()
    pull_df.show(convert.SAMPLE_ROWS)
    print(f"{pull_df.count()} plays")
    return 0


def _show_processed(spark: SparkSession, args: Namespace) -> None:
    """Count processed plays and preview ten rows."""
    processed_df = args.storage.read_processed(spark)
    previews.preview_plays(processed_df, args.season, args.week).show(truncate=60)


def _show_stats(spark: SparkSession, args: Namespace) -> None:
    """Count team-games and preview ten rows."""
    stats = args.storage.read_stats(spark)
    previews.preview_stats(stats, args.team, args.season).show(truncate=False)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over the input tables."""
    query = QUERIES[args.name]
    accepts_storage = "storage" in inspect.signature(query).parameters
    result = query(
        spark, args.tables, **({"storage": args.keep_in} if accepts_storage else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming query that keeps a lake table up to date."""
    if args.stream == "conversion":
        stream_df = landing.stream_files(spark, args.storage, args.files_per_batch)
    else:
        stream_df = stream_plays(
            spark, args.plays_in or args.storage.tables, args.files_per_batch
        )
    with few_listing_tasks(spark):
        STREAMS[args.stream](stream_df, args.storage, args.every).awaitTermination()


def _describe_queries() -> str:
    """Format the name and description of every named query."""
    return "\n\n".join(
        f"{name}\n{textwrap.indent(inspect.getdoc(query), '    ')}"
        for name, query in QUERIES.items()
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_ARGUMENTS = {
    "--storage": {"type": Lake, "required": True, "help": "the lake's folder or URL"},
    "--tables": {"required": True, "help": "the folder with the input tables"},
    "--run-no": {
        "type": int,
        "default": 1,
        "help": "the ingest run whose answers count",
    },
    "--seasons": {
        "type": int,
        "nargs": "+",
        "default": SEASONS,
        "help": "the seasons to request",
    },
    "--source-url": {
        "help": f"ask this API, not the api_responses table; reads ${TOKEN_VARIABLE}"
    },
    "--connections": {
        "type": int,
        "default": 1,
        "help": "requests under way at a time",
    },
    "--season": {"type": int},
    "--week": {"type": int},
    "--team": {},
    "season": {"type": int},
    "week": {"type": int},
    "team": {},
    "--deduplicate": {"action": "store_true", "help": "count each play once"},
    "--no-special-teams": {
        "action": "store_true",
        "help": "leave out kicks that have a down",
    },
    "--tracked-in": {
        "metavar": "TABLES",
        "help": "keep the teams tracked in this folder's list",
    },
    "--big-play-yards": {"type": int, "default": BIG_PLAY_YARDS},
    "--target-bytes": {
        "type": int,
        "default": compact.TARGET_BYTES,
        "help": "the size of a file",
    },
    "--sql": {"help": "a statement to run in place of the reports"},
    "name": {"choices": QUERIES, "metavar": "NAME", "help": "see the command list"},
    "--keep-in": {
        "metavar": "STORAGE",
        "help": "keep the tables that the query stores here",
    },
    "stream": {"choices": STREAMS},
    "--plays-in": {
        "metavar": "TABLES",
        "help": "where plays arrive, if not in the lake's tables",
    },
    "--every": {"help": "an interval such as '1 minute'; without it, catch up and end"},
    "--files-per-batch": {"type": int},
    "--output": {"help": "write the whole result as Parquet to this new folder"},
    "--rows": {"type": int, "default": 50, "help": "rows to show"},
    "--conf": {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    },
    "--log-file": {"help": "log to this file as well as to the console"},
}

_LOAD_ARGS = (
    "--storage",
    "--tables",
    "--seasons",
    "--run-no",
    "--source-url",
    "--connections",
)
_PULL_ARGS = ("--storage", "season", "week", "team")
_STATS_OPTIONS = (
    "--deduplicate",
    "--no-special-teams",
    "--tracked-in",
    "--big-play-yards",
)

_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {
    "run": (_run, _LOAD_ARGS),
    "update": (_update, _LOAD_ARGS),
    "restore": (_restore, ("--storage", "--tables")),
    "ingest": (_ingest, _LOAD_ARGS),
    "convert": (_convert, ("--storage", "--season", "--rows")),
    "aggregate": (_aggregate, ("--storage", *_STATS_OPTIONS)),
    "compact": (_compact, ("--storage", "--target-bytes", "--rows")),
    "build-plays": (_build_plays, ("--storage", "--tables")),
    "validate": (_validate, ("--storage",)),
    "report": (_report, ("--storage", "--team", "--season", "--sql", "--rows")),
    "show-raw": (_show_raw, _PULL_ARGS),
    "show-schema": (_show_schema, _PULL_ARGS),
    "show-processed": (_show_processed, ("--storage", "--season", "--week")),
    "show-stats": (_show_stats, ("--storage", "--team", "--season")),
    "query": (_query, ("name", "--tables", "--keep-in", "--output", "--rows")),
    "stream": (
        _stream,
        ("stream", "--storage", "--plays-in", "--every", "--files-per-batch"),
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="playlake", description="Load and query football plays on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Describe the named queries.")
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in (*arguments, "--conf", "--log-file"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
