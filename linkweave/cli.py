"""Command-line interface: one subcommand per job, plus ``query`` for predefined queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linkweave.errors import MissingDatasetError, NotConvergedError, SchemaError
from linkweave.jobs import components as component_jobs
from linkweave.jobs.archive import backfill_components
from linkweave.jobs.dumps import ingest_json_dump
from linkweave.jobs.export import export_link_graph
from linkweave.jobs.link_table import LinkTable
from linkweave.jobs.refresh import refresh_components
from linkweave.operators.component_stats import component_summary
from linkweave.operators.links import LinkResolver
from linkweave.operators.propagation import DEFAULT_MAX_ROUNDS
from linkweave.plans import (
    changes,
    components,
    dumps,
    edge_lists,
    estimates,
    links,
    models,
    redirects,
    structure,
)
from linkweave.session import build_session, tune_shuffle_partitions
from linkweave.sources.filesystem import Location
from linkweave.sources.json_arrays import read_dump_files, read_json_dump
from linkweave.sources.snapshots import DEFAULT_FOLDER, DEFAULT_INTERVAL
from linkweave.sources.tables import read_dump, read_table, read_tables
from linkweave.sources.workspace import FORMATS, Workspace
from linkweave.streaming.answered_links import AnsweredLinkStream
from linkweave.streaming.change_ingest import ChangeIngestStream
from linkweave.streaming.components import ComponentStream
from linkweave.streaming.mutual_links import MutualLinkStream
from linkweave.streaming.trending import TrendingTargetStream

log = logging.getLogger(__name__)

_PLANS = (
    dumps,
    links,
    redirects,
    components,
    edge_lists,
    structure,
    changes,
    estimates,
    models,
)
QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _PLANS
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}


def _read_resolver(spark: SparkSession, root: str) -> LinkResolver:
    tables = read_tables(spark, root, "wiki_page", "wiki_linktarget", "wiki_redirect")
    return LinkResolver.from_tables(*tables)


def _read_linktarget(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wiki_linktarget")


# Stream name -> (job class, optional reader for its lookup data in the dump).
_STREAMS = {
    "mutual-links": (MutualLinkStream, _read_resolver),
    "components": (ComponentStream, None),
    "change-ingest": (ChangeIngestStream, None),
    "trending-targets": (TrendingTargetStream, _read_linktarget),
    "answered-links": (AnsweredLinkStream, _read_resolver),
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _get_spark_session(args: Namespace) -> SparkSession:
    spark = build_session(args.master)
    data_path = Location(spark, getattr(args, "input", None) or args.workspace)
    tune_shuffle_partitions(spark, data_path.n_bytes())
    return spark


def _get_labelling_options(args: Namespace) -> dict[str, str | int]:
    options = ("snapshot_folder", "snapshot_interval", "max_rounds")
    return {name: getattr(args, name) for name in options}


def _link_components(args: Namespace) -> None:
    """Write a dump's mutual links, their connected components and a summary report."""
    spark = _get_spark_session(args)
    reader = read_json_dump if args.input_format == "json" else read_dump
    workspace = Workspace(spark, args.workspace, args.format)
    component_jobs.run_link_components(
        reader(spark, args.input), workspace, **_get_labelling_options(args)
    )


def _resume(args: Namespace) -> None:
    """Finish a stopped link-components run from its newest snapshot."""
    workspace = Workspace(_get_spark_session(args), args.workspace, args.format)
    component_jobs.finish_link_components(workspace, **_get_labelling_options(args))


def _edge_components(args: Namespace) -> None:
    """Write the connected components of the edge_list table."""
    spark = _get_spark_session(args)
    labels = component_jobs.write_edge_components(
        read_table(spark, args.input, "edge_list"),
        Workspace(spark, args.workspace, args.format),
        **_get_labelling_options(args),
    )
    component_summary(labels).show()


def _refresh(args: Namespace) -> None:
    """Apply the link_changes table to the stored mutual links and components."""
    spark = _get_spark_session(args)
    label_comparison = refresh_components(
        read_dump(spark, args.input),
        read_table(spark, args.input, "link_changes"),
        Workspace(spark, args.workspace, args.format),
    )
    n_changed = label_comparison.filter(
        "old_component IS DISTINCT FROM new_component"
    ).count()
    log.info("%d labels changed", n_changed)


def _backfill(args: Namespace) -> None:
    """Backfill daily mutual links, components and reports from the link_changes table."""
    spark = _get_spark_session(args)
    dump = read_dump(spark, args.input)
    change_feed = read_table(spark, args.input, "link_changes")
    workspace = Workspace(spark, args.workspace)
    backfill_components(dump, change_feed, workspace, args.snapshot_folder, args.day)


def _export_graph(args: Namespace) -> None:
    """Export a dump's link graph as indexed vertex and edge lists in CSV format."""
    spark = _get_spark_session(args)
    export_link_graph(read_dump(spark, args.input), Workspace(spark, args.workspace))


def _merge_links(args: Namespace) -> None:
    """Merge the link_changes table into the stored link table, initializing it if needed."""
    spark = _get_spark_session(args)
    batch = read_table(spark, args.input, "link_changes")
    table = LinkTable(Workspace(spark, args.workspace))
    if not table.is_loaded():
        table.load(read_table(spark, args.input, "wiki_pagelinks"))
    table.merge(batch)
    if args.compact:
        table.compact()


def _ingest_json(args: Namespace) -> None:
    """Convert a directory of JSON array files to the four Parquet tables of a dump."""
    spark = _get_spark_session(args)
    file_stats = ingest_json_dump(
        read_dump_files(spark, args.input), Workspace(spark, args.workspace)
    )
    file_stats.groupBy("dump_table", "status").count().orderBy(
        "dump_table", "status"
    ).show()


def _stream(args: Namespace) -> None:
    """Run a streaming job on Parquet files as they arrive in a directory."""
    job_class, read_lookup = _STREAMS[args.name]
    if read_lookup and not args.input:
        raise MissingDatasetError(
            f"stream {args.name} needs the dump tables; pass --input"
        )
    spark = _get_spark_session(args)
    lookups = [read_lookup(spark, args.input)] if read_lookup else []
    job = job_class(args.inbox, Workspace(spark, args.workspace), *lookups)
    job.start(args.every, args.max_files).awaitTermination()


def _query(args: Namespace) -> None:
    """Run a predefined query and write its result to results/<name>."""
    spark = _get_spark_session(args)
    query = QUERIES[args.name]
    accepts_workspace = "workspace" in inspect.signature(query).parameters
    result = query(
        spark,
        args.input,
        **({"workspace": args.workspace} if accepts_workspace else {}),
    )
    Workspace(spark, args.workspace, args.format).write(
        result, f"results/{args.name}"
    ).show()


def _queries(args: Namespace) -> None:
    """List the predefined queries."""
    print(
        "\n".join(
            f"{name:<29}{_get_docstring_summary(query)}"
            for name, query in QUERIES.items()
        )
    )


def _positive(text: str) -> int:
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Parsing sets ``run`` to the selected subcommand's handler."""
    input_parser, workspace_parser, format_parser, labelling_parser = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    input_parser.add_argument(
        "--input", required=True, help="folder of the input tables"
    )
    workspace_parser.add_argument(
        "--workspace", required=True, help="folder of the stored datasets"
    )
    workspace_parser.add_argument(
        "--master", help="Spark master, if not given by spark-submit"
    )
    format_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the datasets"
    )
    labelling_parser.add_argument(
        "--snapshot-folder", default=DEFAULT_FOLDER, help="within the workspace"
    )
    labelling_parser.add_argument(
        "--snapshot-interval", type=_positive, default=DEFAULT_INTERVAL
    )
    labelling_parser.add_argument(
        "--max-rounds", type=_positive, default=DEFAULT_MAX_ROUNDS
    )

    parser = ArgumentParser("linkweave", description="Link-graph analytics on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _get_docstring_summary(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    link_components = add_command(
        "link-components",
        _link_components,
        input_parser,
        workspace_parser,
        format_parser,
        labelling_parser,
    )
    link_components.add_argument("--input-format", choices=FORMATS, default="parquet")
    add_command("resume", _resume, workspace_parser, format_parser, labelling_parser)
    add_command(
        "edge-components",
        _edge_components,
        input_parser,
        workspace_parser,
        format_parser,
        labelling_parser,
    )
    add_command("refresh", _refresh, input_parser, workspace_parser, format_parser)
    backfill = add_command("backfill", _backfill, input_parser, workspace_parser)
    backfill.add_argument(
        "--snapshot-folder", default=DEFAULT_FOLDER, help="within the workspace"
    )
    backfill.add_argument(
        "--day", type=date.fromisoformat, action="append", help="default: all"
    )
    add_command("export-graph", _export_graph, input_parser, workspace_parser)
    merge = add_command("merge-links", _merge_links, input_parser, workspace_parser)
    merge.add_argument(
        "--compact", action="store_true", help="also rewrite the settled links"
    )
    add_command("ingest-json", _ingest_json, input_parser, workspace_parser)
    stream = add_command("stream", _stream, workspace_parser)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument("--inbox", required=True, help="folder in which files arrive")
    stream.add_argument(
        "--input", help="folder of the dump tables, for jobs that look them up"
    )
    stream.add_argument(
        "--every", help='such as "1 minute"; by default, catch up and stop'
    )
    stream.add_argument("--max-files", type=_positive, help="per batch")
    query = add_command("query", _query, input_parser, workspace_parser, format_parser)
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the command queries"
    )
    add_command("queries", _queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linkweave").setLevel(logging.INFO)
    try:
        args.run(args)
    except (MissingDatasetError, NotConvergedError, SchemaError) as error:
        log.error("%s", error)
        return 1
    return 0
