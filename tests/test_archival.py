import json
from datetime import datetime

import pytest
from mendline.archival.templates import get_template
from mendline.sources.objects import Bucket
from tests.builders import NOW, job, make_tables, make_upload
from tests.comparison import connect_duckdb

RUN_MINUTE = "2024-10-31-00-30"
JOBS = [
    job(1, "in1", "old.pdf", start_date=datetime(2024, 1, 1)),
    job(2, "in1", "sub/città 100%.pdf", cga="v3"),
    job(3, "in2", "lost.pdf"),
    job(4, "in3", "empty.pdf"),
    job(5, "in3", None, "Report"),
    job(6, "in4", "sub/index.csv"),
]
DOCUMENTS = {
    "jobs/sub/città 100%.pdf": b"\xff\x00new",
    "jobs/empty.pdf": b"",
    "jobs/sub/index.csv": b"no manifest",
}
EXPECTED_FILES = {
    f"{RUN_MINUTE}/città 100%.pdf": b"\xff\x00new",
    f"{RUN_MINUTE}/empty.pdf": b"",
    f"{RUN_MINUTE}/index.csv": "\n".join(
        [
            "in1||v3||sub/città 100%.pdf",
            "in2||||lost.pdf",
            "in3||||empty.pdf",
            "in4||||sub/index.csv",
        ]
    ).encode(),
    f"{RUN_MINUTE}/STARTDMS": b"",
}
EXPECTED_STATUSES = [
    (1, "ARCHIVAL SKIPPED", NOW),
    (2, "ARCHIVED", NOW),
    (3, "READY", None),
    (4, "ARCHIVED", NOW),
    (5, "ARCHIVAL SKIPPED", NOW),
    (6, "READY", None),
]


def make_tables_with_documents(spark, documents=DOCUMENTS, **rows_by_table):
    uploads = (
        [("jobs/sub/città 100%.pdf", b"replaced"), *documents.items()]
        if documents
        else []
    )
    stored_objects = [
        make_upload(put_id, key, content, "documents")
        for put_id, (key, content) in enumerate(uploads)
    ]
    tables = make_tables(spark, stored_object=stored_objects, **rows_by_table)
    return tables, Bucket(tables["stored_object"], "documents")


def statuses(archiver):
    return archiver.jobs().select("id", "archival_status", "archival_time")


def test_rejects_unknown_template():
    with pytest.raises(ValueError, match="Unknown template"):
        get_template("contratto")
