"""Write one of the corpus reports over a data set as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from ladderlens.llm import queries
from ladderlens.session import start_session

REPORTS = {
    "chat": queries.conversation_digests,
    "passages": queries.repeated_passages,
    "mix": queries.mixture,
    "licenses": queries.license_labels,
    "count-tokens": queries.token_counts,
    "benchmark-overlap": queries.benchmark_overlap,
    "quality": queries.quality_verdicts,
    "toxicity": queries.toxicity_scores,
    "token-checksums": queries.stored_tokens,
    "near-duplicates": queries.near_duplicate_groups,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m ladderlens.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="report", metavar="REPORT", required=True)
    for name, query in REPORTS.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "data_set", help="the folder with documents.parquet and the rest"
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = start_session(f"ladderlens {args.report}")
    REPORTS[args.report](spark, args.data_set).write.parquet(args.output)


if __name__ == "__main__":
    main()
