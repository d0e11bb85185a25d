"""Command-line interface with one subcommand per job or analysis.

Each command derives its arguments and help text from its handler's signature and docstring.
DataFrame parameters are passed as paths.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ladderlens.graph import archetypes, cores, influence, links, reach, teams
from ladderlens.jobs import load, maintain, refresh, report
from ladderlens.models import forecast, outliers, partners, roles, similarity
from ladderlens.operators import (
    attributes,
    consistency,
    inspection,
    ladders,
    moves,
    overview,
    quality,
    requests,
    revisions,
    sketches,
    spelling,
    trends,
    usage,
)
from ladderlens.session import batched_listing_conf, default_settings, start_session
from ladderlens.sources.folder import read_folder
from ladderlens.sources.snapshots import read_documents
from ladderlens.sources.table import TableError, read_facts, read_parquet
from ladderlens.streaming import jobs as streams

COMMAND_HANDLERS: dict[str, Callable] = {
    "load": load.load_folder,
    "load-file": load.load_file,
    "load-archive": load.load_archive,
    "load-and-rank": load.load_and_rank,
    "load-and-report": load.load_and_report,
    "watch": streams.watch_folder,
    "keep-newest-revisions": streams.keep_newest_revisions,
    "keep-usage-totals": streams.keep_usage_totals,
    "keep-move-histories": streams.keep_move_histories,
    "keep-fetches-per-day": streams.keep_fetches_per_day,
    "status": load.folder_status,
    "documents": inspection.document_summaries,
    "field-drift": inspection.field_drift,
    "reconcile": inspection.reconcile,
    "merge": maintain.merge_revisions,
    "compact": maintain.compact,
    "compact-fragments": maintain.compact_fragments,
    "refresh": refresh.refresh,
    "update-totals": refresh.update_totals,
    "report-archive": report.report_archive,
    "import": maintain.import_table,
    "dedupe": maintain.deduplicate,
    "clean": maintain.clean_names,
    "unused-folders": maintain.unused_folders,
    "audit": quality.audit,
    "month-gaps": quality.ladder_month_gaps,
    "reported-gaps": consistency.reported_usage_gaps,
    "stray-keys": consistency.stray_keys,
    "nature-gaps": consistency.nature_map_gaps,
    "revision-impact": revisions.revision_impact,
    "revision-changes": revisions.revision_changes,
    "profile": overview.table_profile,
    "rows-per-period": overview.rows_per_period,
    "distinct-entities": overview.distinct_entities,
    "mean-usage": usage.mean_usage,
    "total-usage": usage.total_usage,
    "top-usage": usage.top_usage_pct,
    "usage-trend": usage.usage_trend,
    "usage-with-absences": usage.mean_usage_with_absences,
    "battle-weighted-usage": usage.battle_weighted_usage,
    "ladder-leaderboard": ladders.ladder_leaderboard,
    "ladder-activity": ladders.ladder_activity,
    "tiers": ladders.usage_tiers,
    "usage-by-rating": ladders.usage_by_rating,
    "monthly-leaderboard": trends.monthly_leaderboard,
    "movers": trends.usage_movers,
    "lifespans": trends.entity_lifespans,
    "diversity": trends.diversity_and_shift,
    "attribute-totals": attributes.attribute_totals,
    "top-attribute": attributes.top_attribute,
    "entity-report": attributes.entity_report,
    "move-history": attributes.move_history_series,
    "top-attributes": attributes.top_attributes_per_entity,
    "standard-builds": attributes.standard_builds,
    "attribute-histories": attributes.attribute_histories,
    "spread-profile": attributes.spread_point_profile,
    "signature-moves": moves.signature_moves,
    "moveset-drift": moves.moveset_drift,
    "resolve-moves": requests.resolve_move_names,
    "suggest-names": spelling.suggest_entity_names,
    "answer-attribute-rankings": requests.answer_attribute_rankings,
    "answer-usage-rankings": requests.answer_usage_rankings,
    "answer-move-histories": requests.answer_move_histories,
    "answer-usage-trends": requests.answer_usage_trends,
    "synergy": links.synergy,
    "cores": cores.strongest_cores,
    "influence": influence.influence,
    "partner-groups": reach.partner_groups,
    "hops": reach.hops_from,
    "teams": teams.build_teams,
    "archetypes": archetypes.team_archetypes,
    "distinct-builds": sketches.approx_distinct_builds,
    "usage-quantiles": sketches.approx_usage_quantiles,
    "heavy-spreads": sketches.approx_heavy_spreads,
    "similar-movesets": similarity.similar_movesets,
    "roles": roles.moveset_clusters,
    "forecast": forecast.forecast_usage,
    "recommend": partners.recommend_teammates,
    "unusual-snapshots": outliers.unusual_snapshots,
}


def _read_raw_counts(spark: SparkSession, folder: str) -> DataFrame:
    return read_documents(read_folder(spark, folder), ["raw_count"])


# Maps each parameter that is passed as a path to its metavar and reader function.
INPUTS: dict[str, tuple[str, Callable[[SparkSession, str], object]]] = {
    "facts": ("TABLE", read_facts),
    "links": (
        "TABLE",
        lambda spark, path: links.teammate_links(read_facts(spark, path)),
    ),
    "graph": (
        "TABLE",
        lambda spark, path: links.teammate_graph(read_facts(spark, path)),
    ),
    "files": ("FOLDER", read_folder),
    "documents": ("FOLDER", _read_raw_counts),
    "archive": ("ARCHIVE", read_parquet),
    "revisions": ("REVISIONS", read_parquet),
    "requests": ("REQUESTS", read_parquet),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ladderlens").setLevel(logging.INFO)
    handler = COMMAND_HANDLERS[options["command"]]
    spark = options["spark"] = start_session(f"ladderlens {options['command']}")
    try:
        kwargs = {
            name: (
                INPUTS[name][1](spark, options[name])
                if name in INPUTS
                else options[name]
            )
            for name in inspect.signature(handler).parameters
        }
        with default_settings(spark, batched_listing_conf(spark)):
            return _output_result(handler(**kwargs), options)
    except (AnalysisException, OSError, TableError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ladderlens", description="Load and analyse snapshots."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, handler in COMMAND_HANDLERS.items():
        doc = inspect.getdoc(handler).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0], description=doc
        )
        signature = inspect.signature(handler)
        for parameter in signature.parameters.values():
            if parameter.annotation is not SparkSession:
                _add_argument(subparser, parameter)
        if signature.return_annotation is DataFrame:
            subparser.add_argument("--output", help="a new folder for the whole result")
            subparser.add_argument(
                "--format", choices=["parquet", "csv", "json"], default="parquet"
            )
            subparser.add_argument(
                "--show", type=int, default=50, help="rows to print otherwise"
            )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    kwargs: dict[str, object] = {}
    if parameter.name in INPUTS:
        kwargs["metavar"] = INPUTS[parameter.name][0]
    elif parameter.annotation is bool:
        kwargs["action"] = "store_true"
    elif parameter.annotation in (int, float):
        kwargs["type"] = parameter.annotation
    elif parameter.annotation in (Iterable[str], Sequence[str]):
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **kwargs)
    else:
        flag = ("-" if len(parameter.name) == 1 else "--") + parameter.name.replace(
            "_", "-"
        )
        kwargs |= {"default": parameter.default, "help": "default: %(default)s"}
        parser.add_argument(flag, **kwargs)


def _output_result(result: object, options: dict) -> int:
    """Write, print or await a command's result, and return the exit code."""
    match result:
        case DataFrame() if options["output"]:
            result.write.save(options["output"], options["format"], header=True)
        case DataFrame():
            result.show(options["show"], truncate=False)
        case StreamingQuery():
            result.awaitTermination()
        case load.FileLoadResult(source_file, status, n_rows):
            print(f"{source_file}: {status}, {n_rows} rows")
            return 0 if n_rows else 1
        case int():
            print(f"{result} rows written")
        case list():
            sys.stdout.writelines(f"{line}\n" for line in result)
    return 0
