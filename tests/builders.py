"""Builders for small synthetic input rows. Each builder's defaults produce a row that the jobs will process."""

import csv
import json
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mendline.operators.frames import create_local_df
from mendline.sources.schemas import SCHEMAS
from mendline.sources.tables import Tables

NOW = datetime(2024, 10, 30, 23, 30)
RECORD_TYPES = [
    {"id": f"type-{name}", "name": name} for name in ("TV", "BB", "MA", "HW")
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "struct<records_processed: bigint>": pa.struct({"records_processed": pa.int64()}),
}


def asset(id, contract="c1", **values):
    defaults = {
        "status": "ATTIVO",
        "productcode": "CANALE",
        "createddate": "2024-03-01 10:00:00",
    }
    return {"id": id, "childcontract__c": contract, **defaults, **values}


def make_contract(id="c1", status="ATTIVO", record_type="TV", **values):
    defaults = {
        "recordtypeid": f"type-{record_type}",
        "recordtypename__c": record_type,
        "startdate": "2024-02-01 00:00:00",
    }
    return {"id": id, "status": status, **defaults, **values}


def order(id, created="2024-05-01 08:00:00", tv="c1", bb=None, **values):
    defaults = {"type": "CLOSE_CONTRACT", "status": "COMPLETED", "offertype__c": "TV"}
    return {
        "id": id,
        "createddate": created,
        "childcontracttv__c": tv,
        "childcontractbb__c": bb,
        **defaults,
        **values,
    }


def make_billing_account(id, email, parent_id="customer"):
    return {
        "id": id,
        "parentid": parent_id,
        "vlocity_cmt__billdeliverymethod__c": "ELETTRONICO",
        "vlocity_cmt__billingemailaddress__c": email,
    }


def customer(id="customer", contact_id="person"):
    return {"id": id, "vlocity_cmt__personcontactid__c": contact_id}


def job(id, input_name, output_name, description="SIL contract", **values):
    defaults = {
        "archival_status": "READY",
        "start_date": datetime(2024, 10, 20),
        "description": description,
    }
    return {
        "id": id,
        "input_file_name": input_name,
        "output_file_name": output_name,
        **defaults,
        **values,
    }


def run(id, status="STARTED", rule="rule", **values):
    return {
        "id": id,
        "automation_name": rule,
        "status": status,
        "start_date": datetime(2024, 10, 1),
        **values,
    }


def execution(id, processed=10, status="Successful", rule="rule", **values):
    defaults = {
        "last_updated_at": datetime(2024, 10, 2),
        "execution_result": {"records_processed": processed},
    }
    return {
        "execution_id": id,
        "automation_name": rule,
        "execution_status": status,
        **defaults,
        **values,
    }


def make_upload(put_id, key, content=b"", bucket="intake", put_time=NOW):
    content = content.encode() if isinstance(content, str) else content
    return {
        "put_id": put_id,
        "bucket_name": bucket,
        "object_key": key,
        "put_time": put_time,
        "content": content,
    }


def make_log_line(*entries):
    """Build an error log line from ``(record, errors)`` pairs."""
    details = [
        {"record": _to_compact_json(record), "error": _to_compact_json(errors)}
        for record, errors in entries
    ]
    return _to_compact_json({"errorDetails": details})


def _to_compact_json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def make_df(spark, table, rows):
    return create_local_df(spark, rows, SCHEMAS[table])


def make_tables(spark, **rows) -> Tables:
    """Build ``Tables`` from the given rows. Record types default to ``RECORD_TYPES``, and other tables to empty."""
    rows = {"crm_record_type": RECORD_TYPES, **rows}
    return Tables(
        spark,
        lambda name, _: make_df(spark, name, rows.get(name, [])),
        SCHEMAS.__contains__,
    )


def make_arrow_table(table, rows) -> pa.Table:
    columns = (column.strip().split(" ", 1) for column in SCHEMAS[table].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})
    )


def write_tables(folder: Path, **rows) -> str:
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, rows.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def read_table_rows(folder, table) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def read_folder_files(folder) -> dict[str, bytes]:
    """Read all files under the folder recursively, including hidden files, keyed by relative path."""
    root = Path(str(folder))
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def csv_file(path: Path) -> list[list[str]]:
    with path.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def read_csv_rows(folder) -> list[dict]:
    """Read the records of the folder's CSV files as dicts keyed by each file's header."""
    files = map(csv_file, sorted(Path(str(folder)).glob("*.csv")))
    return [
        dict(zip(header, record, strict=True))
        for header, *records in files
        for record in records
    ]


class SimulatedCrash(BaseException):
    """Simulates the job's process being killed, bypassing normal error handling."""


@contextmanager
def stopping(owner, method: str, at_call: int = 1):
    """Patch the method to raise ``SimulatedCrash`` from call number ``at_call`` on, and assert that the block crashes."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_or_delegate(*args, **kwargs):
        if next(call_counter) >= at_call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(SimulatedCrash):
        monkeypatch.setattr(owner, method, crash_or_delegate)
        yield
