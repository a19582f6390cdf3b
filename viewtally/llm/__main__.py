"""Command-line interface for the corpus queries: ``python -m viewtally.llm NAME --data PATH --output PATH``."""

import argparse
from collections.abc import Sequence

from viewtally.llm import queries
from viewtally.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_classifier,
        queries.url_filter,
        queries.pii_detection,
        queries.line_dedup,
        queries.substring_dedup,
        queries.simhash_dedup,
        queries.embedding_dedup,
        queries.benchmark_decontamination,
        queries.bpe_round_trip,
        queries.token_output,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query on a corpus directory and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m viewtally.llm", description="Corpus preparation on Spark."
    )
    subparsers = parser.add_subparsers(required=True, dest="name", metavar="NAME")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data", required=True, metavar="PATH", help="the folder of stored tables"
        )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="PATH",
            help="a new folder for the result",
        )
    args = parser.parse_args(argv)
    QUERIES[args.name](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
