"""Command-line entry point: ``python -m mendline <job> ...``."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from mendline.cli.arguments import parse_arguments
from mendline.scratch import scratch_scope
from mendline.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a job and print its report as JSON. The exit code is 1 if any part failed, and 2 for invalid arguments."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("mendline").setLevel(args.log_level)
    spark = spark or build_session()
    with scratch_scope(spark):
        result = args.command(spark, args)
    print(json.dumps(result.report, default=str, ensure_ascii=False, indent=2))
    return int(result.failed)
