"""Apply a text operator to a corpus directory and save the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cohortkit.llm import queries
from cohortkit.session import build_session

COMMANDS = (
    queries.quality_verdicts,
    queries.quality_ablations,
    queries.near_duplicates,
    queries.judged_captures,
    queries.main_texts,
    queries.pseudonymised_texts,
    queries.repeated_span_digests,
    queries.predicted_languages,
    queries.byte_pair_digests,
    queries.token_counts,
    queries.benchmark_leaks,
    queries.formatted_chats,
    queries.repaired_turns,
    queries.periodic_runs,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments, run the selected command, and save its result."""
    parser = argparse.ArgumentParser(
        prog="python -m cohortkit.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for query in COMMANDS:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--corpus-dir", required=True, help="folder with the corpus tables"
        )
        subparser.add_argument(
            "--save", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = spark or build_session()
    if args.query is queries.pseudonymised_texts and not spark.conf.get(
        queries.PSEUDONYM_KEY_CONF, ""
    ):
        parser.error(
            f"set {queries.PSEUDONYM_KEY_CONF}, or anyone could undo the pseudonyms"
        )
    args.query(spark, args.corpus_dir).write.parquet(args.save)


if __name__ == "__main__":
    main()
