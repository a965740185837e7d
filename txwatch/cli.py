"""Command-line interface: `txwatch monitor` for the streaming application, and one command per job on stored tables."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txwatch.models import anomalies, classifier, segments
from txwatch.plans import (
    alerts,
    history,
    ingest,
    lag,
    networks,
    patterns,
    reconcile,
    reports,
    rule_audit,
    spending,
    tuning,
)
from txwatch.schemas import TABLE_SCHEMAS
from txwatch.session import build_session
from txwatch.sources.codecs import CODECS
from txwatch.sources.kafka import Broker, StartPosition, parse_start
from txwatch.sources.sinks import (
    AlertTextSink,
    AlertMessageSink,
    fan_out,
    preview_alerts,
)
from txwatch.sources.tables import read_table, stream_table
from txwatch.streaming import (
    cooldown,
    event_time,
    feeds,
    monitor,
    scoring,
    tracking,
    traffic,
)
from txwatch.streaming.jobs import StreamOptions
from txwatch.workspace import write_table

JOB_MODULES = (
    *(
        ingest,
        lag,
        alerts,
        history,
        reconcile,
        rule_audit,
        tuning,
        reports,
        spending,
        patterns,
        networks,
    ),
    *(monitor, scoring, event_time, cooldown, tracking, traffic, feeds),
    *(classifier, segments, anomalies),
)
OPTION_PARSERS = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions with signature `(spark, data_dir, ...)`, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_job_parser(subparsers, name: str, job: Callable[..., DataFrame]) -> None:
    """Add a subcommand for `job`, with an option for each parameter whose default has a supported type."""
    description = inspect.getdoc(job)
    parameters = inspect.signature(job).parameters
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.add_argument("data_dir", help="folder with the input tables")
    parser.add_argument(
        "output_dir",
        help="folder for what the job writes; what it returns goes to `result`",
    )
    for parameter in parameters.values():
        flag = f"--{parameter.name.replace('_', '-')}"
        default = parameter.default
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag,
                type=type(default[0]),
                nargs="+",
                default=default,
                help="default: %(default)s",
            )
        elif type(default) in OPTION_PARSERS:
            parser.add_argument(
                flag,
                type=OPTION_PARSERS[type(default)],
                default=default,
                help="default: %(default)s",
            )

    def run(spark: SparkSession, given: argparse.Namespace) -> None:
        result = job(
            spark,
            **{key: value for key, value in vars(given).items() if key in parameters},
        )
        write_table(result, f"{given.output_dir}/result")

    parser.set_defaults(run=run)


def _add_monitor_parser(subparsers) -> None:
    parser = subparsers.add_parser(
        "monitor", help="Score live message feeds and publish alerts until stopped."
    )
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="bootstrap servers; alerts are published there too",
    )
    source.add_argument(
        "--data-dir", help="folder whose message tables grow by files in arrival order"
    )
    parser.add_argument(
        "--output-dir",
        required=True,
        help="folder for `messages`, `printed` and `quarantine`",
    )
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder for positions, rules and history",
    )
    parser.add_argument(
        "--format",
        choices=CODECS,
        default="json",
        help="of every feed that is not given its own",
    )
    for feed in ("transaction", "rule", "alert"):
        parser.add_argument(f"--{feed}-format", choices=CODECS)
    parser.add_argument(
        "--interval", default=StreamOptions.interval, help="time between checkpoints"
    )
    parser.add_argument(
        "--shards",
        type=int,
        default=StreamOptions.shards,
        help="groups that cards are scored in",
    )
    parser.add_argument(
        "--partitions",
        type=int,
        help="tasks that share them; default: shuffle partitions",
    )
    for feed, start in (("transactions", "latest"), ("rules", "earliest")):
        help_text = "where a new Kafka job starts: earliest, latest, or offsets such as 0=120,1=latest"
        parser.add_argument(
            f"--{feed}-from", type=parse_start, default=start, help=help_text
        )
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--expire-idle",
        action="store_true",
        help="read feeds independently and clear idle users",
    )
    mode.add_argument(
        "--commits",
        help="table of offset commits: take over where --group left off, else at latest",
    )
    parser.add_argument("--group", default="scoring", help="default: %(default)s")
    parser.add_argument(
        "--topic-partitions",
        type=int,
        default=0,
        help="if some are missing from --commits",
    )
    parser.add_argument(
        "--preview", action="store_true", help="show the first alerts of each batch"
    )
    parser.add_argument(
        "--once",
        action="store_true",
        help="stop when all available input has been scored",
    )
    parser.set_defaults(run=_run_monitor)


def get_group_start_offsets(
    commits: DataFrame, group: str, n_partitions: int = 0
) -> StartPosition:
    """Return Kafka starting offsets from the commits of `group`, using latest for partitions without a commit."""
    n_partitions = max(
        n_partitions,
        commits.selectExpr("coalesce(max(partition_id) + 1, 0)").first()[0],
    )
    return (
        dict.fromkeys(range(n_partitions))
        | dict(feeds.get_committed_offsets(commits, group).collect())
        or "latest"
    )


def _run_monitor(spark: SparkSession, given: argparse.Namespace) -> None:
    format_overrides = given.transaction_format, given.rule_format, given.alert_format
    formats = monitor.Formats(*(fmt or given.format for fmt in format_overrides))
    output_dir = given.output_dir
    start_job = monitor.start_monitor
    transactions_from = given.transactions_from
    tables = f"transaction_{formats.transactions}", f"rule_{formats.rules}"
    if given.expire_idle:
        start_job = monitor.start_unordered_monitor
    elif given.commits:
        commits = spark.read.schema(TABLE_SCHEMAS["offset_commits"]).parquet(
            given.commits
        )
        positions = feeds.GroupPositions(spark, output_dir, given.group)
        start_job = partial(start_job, positions=positions)
        if given.kafka:
            transactions_from = get_group_start_offsets(
                commits, given.group, given.topic_partitions
            )
        else:
            positions.take_over(
                read_table(spark, given.data_dir, tables[0]), commits, datetime.now(UTC)
            )

    if given.kafka:
        broker = Broker(given.kafka)
        streams = broker.transactions(spark, transactions_from), broker.rules(
            spark, given.rules_from
        )
        publish = broker.alert_sink(CODECS[formats.alerts])
    else:
        streams = [stream_table(spark, given.data_dir, name) for name in tables]
        publish = AlertMessageSink(
            spark, f"{output_dir}/messages", CODECS[formats.alerts]
        ).append
    sinks = [
        publish,
        AlertTextSink(spark, f"{output_dir}/printed").append,
        *([preview_alerts] if given.preview else []),
    ]
    options = StreamOptions(
        given.checkpoint,
        f"{output_dir}/quarantine",
        given.interval,
        given.shards,
        given.partitions,
    )
    with start_job(*streams, formats, fan_out(*sinks), options) as job:
        if given.once:
            job.finish()
        else:
            job.await_termination()


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="txwatch", description="Card-transaction monitoring on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_monitor_parser(subparsers)
    for name, job in discover_jobs().items():
        _add_job_parser(subparsers, name, job)
    args = parser.parse_args(argv)
    args.run(build_session(), args)
