"""Run one of the corpus jobs: ``python -m mendline.llm JOB --tables FOLDER --output FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from mendline.llm import queries
from mendline.scratch import scratch_scope
from mendline.session import build_session

JOBS = (
    queries.page_texts,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.source_mixture,
    queries.token_counts,
    queries.piece_ids,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        prog="mendline.llm", description="Prepare a text corpus for training, on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", required=True, metavar="JOB")
    for query in JOBS:
        job_parser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__.replace("%", "%%")
        )
        job_parser.set_defaults(query=query)
        job_parser.add_argument(
            "--tables",
            required=True,
            help="folder with a <name>.parquet for each table",
        )
        job_parser.add_argument(
            "--output", required=True, help="new folder for the result, as Parquet"
        )
    args = parser.parse_args(argv)
    spark = spark or build_session()
    with scratch_scope(spark):
        args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
