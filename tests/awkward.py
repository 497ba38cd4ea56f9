"""Synthetic edge-case tables for the tests, including deliberately malformed text.

Values are drawn from small pools of edge cases, so that ties, nulls, dangling foreign keys, duplicates and skewed
keys all occur together.
"""

import json
import random
from datetime import datetime, timedelta

from tests.builders import NOW, RECORD_TYPES, make_log_line, make_upload

RULES = [
    "asset_activation_date_updater",
    "asset_product_termination_updater",
    "contact_email_updater",
    "other",
]
VALID_TIMESTAMPS = [
    "2024-10-06 02:30:00",
    "2024-02-29 23:59:59",
    "2023-01-01 00:00:00",
    "2024-07-01 00:00:00",
]
INVALID_TIMESTAMPS = [
    "",
    "2023-02-29 10:00:00",
    "2024-1-2 3:04:05",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:00\n",
    None,
]
EMAILS = [
    "a@x.example",
    "a@x.example",
    "A@x.example",
    " à@x.example ",
    "",
    'q"t,\\@x.example',
    "l\r\nb\n",
    None,
]
MALFORMED_LOG_LINES = [
    "",
    " \t",
    "log rotated",
    "null",
    "[]",
    '{"errorDetails":null}',
    '{"errorDetails":[]}',
    '{"errorDetails":"[]"}',
    '{"errorDetails":{}}',
    '{"errorDetails":[null]}',
    '{"errorDetails":[{"record":"{}","error":"[{}]"},7]}',
    '{"errorDetails":[{"record":"{}","error":"[{}]"}]} trailing',
    '{"errorDetails":[{"record":"{}","error":"[{}]"}],"cut":',
    '{"errorDetails":[{"record":"{} x","error":"[{}]"},{"record":"{}"},{"record":""},{"error":"[{}]"}]}',
    '{"errorDetails":[{"record":{"Id":"a1"},"error":"[{}]"},{"record":"{}","error":[{}]}]}',
    "{'errorDetails':[]}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        **_generate_crm_tables(rng),
        **_generate_document_tables(rng),
        **_generate_run_tables(rng),
    }
    objects = [
        *_generate_document_files(rng),
        *_generate_error_logs(rng),
        *_generate_request_files(rng),
        *_generate_snapshots(rng),
    ]
    rng.shuffle(objects)
    tables["stored_object"] = [
        make_upload(put_id, *values) for put_id, values in enumerate(objects)
    ]
    for name in ("crm_asset", "crm_order", "doc_config", "stored_object"):
        tables[name] += rng.choices(tables[name], k=len(tables[name]) // 5)
        rng.shuffle(tables[name])
    return tables


def _generate_rows(rng, key_column, ids, **choices):
    return [
        {
            key_column: id,
            **{name: rng.choice(values) for name, values in choices.items()},
        }
        for id in ids
    ]


def _generate_ids(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def _skewed_foreign_keys(ids):
    """Return a pool of foreign keys in which about a third reference the first ID and a few are null or dangling."""
    return [
        *ids,
        *[ids[0]] * (len(ids) // 2),
        *[None, "", "nobody"] * (1 + len(ids) // 40),
    ]


def _generate_crm_tables(rng):
    contract_ids = _generate_ids("c", 240)
    account_ids = _generate_ids("b", 60)
    contact_ids = ["p", *_generate_ids("persona-", 24)]
    statuses = [*["ATTIVO", "CESSATO"] * 5, "attivo", None]
    timestamps = VALID_TIMESTAMPS * 4 + INVALID_TIMESTAMPS
    record_types = ["TV"] * 5 + ["BB"] * 4 + ["MA", "HW", "tv", None]
    return {
        "crm_record_type": [*RECORD_TYPES, {"id": "type-None", "name": None}],
        "crm_contract": _generate_rows(
            rng,
            "id",
            contract_ids,
            status=statuses,
            recordtypeid=[
                None,
                *(f"type-{record_type}" for record_type in record_types),
            ],
            recordtypename__c=record_types,
            order_number__c=["007", "", None],
            startdate=timestamps,
            billing_id__c=_skewed_foreign_keys(account_ids),
            causale_cessazione__c=[None] * 6
            + ["", "INSOLUTO", "CAMBIO_CASA", "BONIFICA DA IT"],
            data_cessazione_dt__c=timestamps,
            data_richiesta_cessazione_dt__c=timestamps,
        ),
        "crm_asset": _generate_rows(
            rng,
            "id",
            _generate_ids("a", 900),
            childcontract__c=_skewed_foreign_keys(contract_ids),
            productcode=["CANALE"] * 8
            + ["", None, "X_PENALE", "EXIT_FEE_TV", "COSTI_DI_MIGRAZIONE_BB", "penal"],
            status=["ATTIVO"] * 9 + statuses,
            rootproductspec__c=["TELCO", "TELCO", "LLAMA", "VIDEO", None],
            createddate=timestamps,
            vlocity_cmt__activationdate__c=[
                None,
                None,
                None,
                "",
                "2024-10-08",
                "2024-02-30",
            ],
            vlocity_cmt__disconnectdate__c=[None, "2020-01-02T00:00:00.000+0000"],
        ),
        "crm_order": _generate_rows(
            rng,
            "id",
            _generate_ids("o", 700),
            type=["CLOSE_CONTRACT"] * 4
            + ["CONTRACT_RECONNECTION", "CHANGE_CONSISTENCY", "NEW_SALE", None],
            status=["COMPLETED", "Completato"] * 3
            + ["SUBMITTED", "EXECUTION", "Activated", "DRAFT", None],
            og_action__c=["CEASE", None],
            offertype__c=record_types,
            createddate=timestamps,
            childcontracttv__c=_skewed_foreign_keys(contract_ids) + [None] * 400,
            childcontractbb__c=_skewed_foreign_keys(contract_ids) + [None] * 400,
        ),
        "crm_account": _generate_rows(
            rng,
            "id",
            account_ids,
            parentid=_skewed_foreign_keys(account_ids[::-1]) + account_ids,
            vlocity_cmt__billdeliverymethod__c=["ELETTRONICO"] * 6
            + ["elettronico", None],
            vlocity_cmt__billingemailaddress__c=EMAILS,
            vlocity_cmt__personcontactid__c=_skewed_foreign_keys(contact_ids),
        ),
        "crm_contact": _generate_rows(
            rng, "id", contact_ids, email=[None] * 6 + ["", "p@x.example"]
        ),
    }


def _generate_output_names():
    return [
        *_generate_ids("d", 60),
        *_generate_ids("sub/d", 8),
        "/rooted.pdf",
        "città 100%.pdf",
        "a#b||c",
        "x.gz",
        "_hidden",
    ]


def _generate_document_tables(rng):
    cutoff = datetime(2024, 9, 30)
    timestamps = [
        cutoff,
        cutoff - timedelta(microseconds=1),
        NOW,
        NOW,
        NOW + timedelta(days=9),
        None,
    ]
    text_values = ["T1", "T2", "", "a#b", "x\ny", None]
    config_names = [
        "CGA_TV_a",
        "CGA_BB_b",
        "CGA",
        "oldCGA_TV",
        "cga_TV_a",
        "CGA_TV_a_version",
        "CGA_version",
        None,
    ]
    return {
        "doc_job": _generate_rows(
            rng,
            "id",
            range(400),
            input_file_name=_skewed_foreign_keys(_generate_ids("in", 40)),
            output_file_name=_skewed_foreign_keys(_generate_output_names()),
            description=["SIL a", "Apollo b", "Report c"] * 3 + ["sil", " SIL", None],
            cga=["v1", "v|", "", None],
            start_date=timestamps,
            archival_status=["READY"] * 7 + ["ARCHIVED", "ARCHIVED", "ready", None],
            archival_time=timestamps,
        ),
        "doc_meta": _generate_rows(
            rng,
            "meta_id",
            range(500),
            job_id=[*range(410), *[0] * 200, None],
            ds_mode=text_values,
            ds_date_time=[
                datetime(2024, 10, 6, 2, 30),
                datetime(2024, 1, 2, 3, 4, 5, 120000),
                None,
            ],
            offer_type=text_values,
            contract_code_tv=text_values,
            work_order_number=text_values,
        ),
        "doc_config": _generate_rows(
            rng,
            "config_name",
            config_names * 5,
            config_value=["t1.pdf", "t2.pdf", "sub/t1.pdf", "", None],
            active=[True, True, True, False, None],
            created_date=[
                NOW,
                NOW,
                datetime(2024, 10, 30),
                datetime(2024, 10, 31),
                None,
            ],
        ),
    }


def _generate_run_tables(rng):
    timestamps = [
        datetime(2024, 10, day, 2, 30, 0, micros)
        for day in (1, 6, 7, 8, 20)
        for micros in (0, 1500)
    ]
    counts = [0, 1, 2, 3, 50, None]
    execution_ids = _generate_ids("e", 30)
    return {
        "run_ledger": _generate_rows(
            rng,
            "id",
            range(300),
            automation_name=RULES,
            status=["STARTED"] * 3
            + ["COMPLETED"] * 2
            + ["PARTIAL_FAILURE", "FAILURE", "Failed", "SKIPPED", "odd"],
            start_date=timestamps,
            end_date=[*timestamps, None],
            total_records=counts,
            passed_records=counts,
            failed_records=counts,
            stack_trace=["", "è 😀 " * 20_000, None, *["Successful"] * 30],
            execution_id=_skewed_foreign_keys(execution_ids) + [None, ""] * 3,
        ),
        "load_execution": _generate_rows(
            rng,
            "execution_id",
            [*execution_ids, "", 'q"è\\'],
            automation_name=RULES,
            execution_status=["Successful", "Successful", "Error", "InProgress"],
            last_updated_at=timestamps,
            execution_result=[
                None,
                *({"records_processed": count} for count in counts),
            ],
        ),
    }


def _generate_document_files(rng):
    keys = [f"jobs/{name}" for name in [*_generate_output_names(), "orphan"]]
    keys += ["/rooted.pdf", "/t1.pdf", "terms/TV/t1.pdf", "terms/BB/t2.pdf"] * 3
    return [
        (key, rng.randbytes(rng.randrange(4)), "documents")
        for key in rng.choices(keys, k=140)
    ]


def _generate_error_logs(rng):
    def make_error_detail():
        record = {
            "Id": rng.choice([*_generate_ids("a", 120), "p", 5, None]),
            rng.choice(["a.b", "A", "a", "code"]): "r",
        }
        values = [None, 1, True, {"z": [1]}, 'è,"\n']
        error = {
            "code": rng.choice(["BUSY", "GONE", "", None]),
            "a": rng.choice(values),
        }
        error_payloads = [[error], [error], [error, {}], [], error, [1]]
        return rng.choice([record] * 9 + [None, [record]]), rng.choice(error_payloads)

    def make_log_content():
        lines = [
            make_log_line(make_error_detail(), make_error_detail())
            for _ in range(rng.randrange(9))
        ]
        return "\n".join(lines + lines[:1] + rng.sample(MALFORMED_LOG_LINES, 3))

    folders = [*_generate_ids("e", 24), *["e0"] * 12, "stray"]
    logs = [
        (
            f"{rng.choice(folders)}/{rng.randrange(6)}.jsonl",
            make_log_content(),
            "errors",
        )
        for _ in range(90)
    ]
    return [*logs, ("e29/empty.jsonl", "", "errors")]


def _generate_request_files(rng):
    headers = ["ContractId,p,n"] * 12 + [
        '"my, contractID"',
        "\ufeffcontractid",
        "id,contractid",
        "",
        "contract_id",
    ]
    records = [
        "c1,9.90,",
        " c2\u00a0,,x,extra",
        '"c3","1,5","say ""hi""\r\nthere"',
        "",
        "\t,1",
        "C1",
        "c1, 2 ",
        '""',
    ]

    def make_request_file():
        put_time = datetime(2024, 10, 6, 1) + timedelta(
            minutes=15 * rng.randrange(40), microseconds=rng.randrange(2)
        )
        sender = rng.choice(["a", "a", "_b", ".c", "è %", "x_2024_01_01_00_00"])
        timestamps = [f"2024_10_06_09_{minute}" for minute in range(10, 20)]
        timestamp = rng.choice([*timestamps, "2024_02_30_00_00", "2024_10_05_23_59"])
        invalid_names = [
            f"_{timestamp}.csv",
            f"a_{timestamp}.CSV",
            "..csv",
            "a.b.c",
            "plain",
        ]
        name = rng.choice([f"{sender}_{timestamp}.csv"] * 20 + invalid_names)
        line_ending = rng.choice(["\n", "\r\n"])
        lines = [
            rng.choice(headers),
            *rng.choices(records, k=rng.choice([0, 3, 6, 6, 6, 6, 6, 6, 6, 900])),
        ]
        text = line_ending.join(lines) + rng.choice(["", line_ending])
        content = rng.choice([text.encode()] * 14 + [b"", b"contractid\n\xe8\n"])
        return (
            f"incoming/{rng.choice(['', 'manual/'])}{name}",
            content,
            "intake",
            put_time,
        )

    return [make_request_file() for _ in range(160)]


def _generate_snapshots(rng):
    def make_snapshot_json():
        tables = [
            {
                "table_schema": rng.choice(["crm", "doc", "CRM", None]),
                "table_name": rng.choice(["asset", "job", "Z", None]),
            }
            for _ in range(12)
        ]
        text = json.dumps(
            {
                "DBInstanceIdentifier": rng.choice(
                    ["backoffice", "backoffice", *_generate_ids("i", 5), None]
                ),
                "DBSnapshotArn": rng.choice(["s1", "s2", "s2", None]),
                "SnapshotCreateTime": rng.choice(
                    ["2024-10-06T02:30:00Z"] * 4
                    + ["2025-02-30T00:00:00Z", "2025-01-01", None]
                ),
                "tables": rng.choice([tables] * 5 + [None, "none", [*tables, 3]]),
            }
        )
        return rng.choice([text] * 8 + [text[:-1], f"{text}x"])

    return [
        (f"{rng.randrange(50)}.json", make_snapshot_json(), "snapshots")
        for _ in range(70)
    ]
