"""Read and write folders of CSV files in the exact format that the CRM loader requires.

Files are UTF-8, each has a header, and every record ends with CRLF. Fields are quoted only when necessary,
nulls and empty strings are written identically, and whitespace and line breaks within a field are preserved.
"""

import csv
import io
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    monotonically_increasing_id,
    posexplode,
    when,
)

from mendline.functions.csv_text import RECORD_TERMINATOR, records, render_record
from mendline.location import (
    Location,
    PathLike,
    staging_directory,
    resolve_location,
    commit_staged_files,
)
from mendline.operators.frames import with_columns_evaluated_once
from mendline.session import run_concurrently

RECORDS_PER_FILE = 500_000
STATE_FILE = "_state.json"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_TASK_MASK = (1 << 33) - 1


def write_csv(
    frame: DataFrame, folder: PathLike, records_per_file: int = RECORDS_PER_FILE
) -> None:
    """Write ``part-00000.csv`` and so on in parallel, in place of what an earlier call wrote to ``folder``.

    The earlier files stand until all new ones are ready. A frame without rows gives a header-only file.
    """
    write_csv_in_order([(frame, folder)], records_per_file)


def write_csv_in_order(
    outputs: Sequence[tuple[DataFrame, PathLike]],
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Like :func:`write_csv` for multiple folders: stage all outputs first, then commit them in order."""
    spark = outputs[0][0].sparkSession
    with ExitStack() as stack:
        staging_actions = []
        for df, folder in outputs:
            target = resolve_location(spark, folder)
            staging_dir = stack.enter_context(staging_directory(target))
            staging_actions.append(
                partial(
                    _stage_parts, df, staging_dir / "parts", target, records_per_file
                )
            )
        for commit in run_concurrently(spark, staging_actions):
            commit()


def _stage_parts(
    frame: DataFrame, drafts: Location, target: Location, records_per_file: int
) -> Callable[[], None]:
    """Stage the part files in ``drafts`` and return a callback that commits them to ``target``."""
    header = io.StringIO()
    csv.writer(header, lineterminator=RECORD_TERMINATOR).writerow(frame.columns)
    positional_df = frame.toDF(
        *(f"_{position}" for position in range(len(frame.columns)))
    )
    record = render_record([col(name).cast("string") for name in positional_df.columns])
    is_first_in_file = (
        monotonically_increasing_id().bitwiseAND(_ROW_IN_TASK_MASK) % records_per_file
        == 0
    )
    # Without this barrier, the optimizer would assign ids to a local relation's rows before they are partitioned.
    rendered = with_columns_evaluated_once(positional_df, record=record)
    lines = rendered.select(
        concat(when(is_first_in_file, header.getvalue()).otherwise(""), "record")
    )

    lines.write.options(
        lineSep=RECORD_TERMINATOR, maxRecordsPerFile=records_per_file
    ).text(drafts.uri, "none")
    parts = [
        entry
        for entry in drafts.entries()
        if entry.base_name.startswith("part-") and entry.size
    ]
    target.make_folder()
    return partial(
        _replace_parts,
        target,
        [drafts / part.base_name for part in parts],
        header.getvalue().encode(),
    )


def _replace_parts(target: Location, drafts: list[Location], header: bytes) -> None:
    """Commit the staged files. Stale parts from an earlier, larger write are truncated to the header."""
    state_file = target / STATE_FILE
    num_parts = max(
        len(drafts), state_file.read_json()["parts"] if state_file.exists() else 1
    )
    parts = [target / f"part-{index:05d}.csv" for index in range(num_parts)]
    state_file.write_json({"parts": num_parts, "complete": False})
    commit_staged_files(drafts, parts)
    for stale_part in parts[len(drafts) :]:
        stale_part.write_bytes(header)
    state_file.write_json({"parts": num_parts, "complete": True})


def _require_complete_uri(spark: SparkSession, folder: PathLike) -> str:
    source = resolve_location(spark, folder)
    state_file = source / STATE_FILE
    if state_file.exists() and not state_file.read_json()["complete"]:
        raise RuntimeError(
            f"{source} was left half replaced; run the job that publishes it again"
        )
    return source.uri


def read_csv(spark: SparkSession, folder: PathLike, schema: str) -> DataFrame:
    """Read the CSV files under ``folder`` recursively. Headers must match ``schema``; empty fields become null."""
    reader = spark.read.schema(schema).options(
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep=RECORD_TERMINATOR,
        escape='"',
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    return reader.csv(_require_complete_uri(spark, folder))


def read_csv_records(spark: SparkSession, folder: PathLike) -> DataFrame:
    """Return the raw text of each data record as ``csv_record``. Files are read whole, as their size is bounded."""
    files = spark.read.text(_require_complete_uri(spark, folder), wholetext=True)
    indexed_records = files.select(
        posexplode(records(col("value"))).alias("position", "csv_record")
    )
    return indexed_records.filter(col("position") > 0).select("csv_record")
