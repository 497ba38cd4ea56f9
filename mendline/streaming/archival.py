"""Maintain the document archival queue from a stream of rendering jobs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from mendline.archival.selection import (
    DOCUMENT_KEY,
    JOB_ORDER,
    candidate_jobs,
    detailed_jobs,
    with_details_check,
)
from mendline.archival.templates import JOB_TEMPLATES
from mendline.location import PathLike, resolve_location
from mendline.operators.latest import latest_per_key
from mendline.scratch import materialize
from mendline.streaming.runner import StreamJob, upsert_to_table


def archival_queue(
    jobs: DataFrame, details: DataFrame, folder: PathLike, run_time: datetime
) -> StreamJob:
    """Upsert the latest eligible job per template and input, with a count of the jobs it has ``superseded``.

    The set of jobs with details is materialized once, when the stream is set up.
    """
    jobs_with_details = materialize(detailed_jobs(details))
    candidates = candidate_jobs(jobs, JOB_TEMPLATES, run_time).select(
        *DOCUMENT_KEY, *JOB_ORDER, "output_file_name"
    )
    eligible = with_details_check(
        candidates.dropDuplicates(["job_id"]), jobs_with_details
    ).filter("details_ok")
    queue = latest_per_key(
        eligible.drop("details_ok"),
        DOCUMENT_KEY,
        JOB_ORDER,
        superseded=count(lit(1)) - 1,
    )
    queue = queue.select(*DOCUMENT_KEY, "job_id", "output_file_name", "superseded")
    return upsert_to_table(
        queue, DOCUMENT_KEY, resolve_location(jobs.sparkSession, folder)
    )
