"""Tests that compare column expressions with Python's standard library handling of the same formats."""

import csv
import io
import json
import posixpath
import uuid
from datetime import date, datetime, timedelta, timezone
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import array, col, struct, transform

from mendline.functions import csv_text, json_text, paths, text, times
from mendline.operators.frames import create_local_df

VALUE = "value"


def evaluate(spark, values, expression, data_type="string"):
    df = create_local_df(
        spark, [{VALUE: value} for value in values], f"{VALUE} {data_type}"
    )
    return [row[0] for row in df.select(expression(col(VALUE))).collect()]


def generate_all_strings(tokens, max_tokens):
    return [
        "".join(sequence)
        for length in range(max_tokens + 1)
        for sequence in product(tokens, repeat=length)
    ]


def test_csv_parsing_matches_python_for_all_short_inputs(spark):
    texts = generate_all_strings(["a", ",", '"', "\n", "\r\n"], 6)

    def parse_csv(content):
        cells = transform(
            csv_text.records(content),
            lambda row: array(*(csv_text.cell(row, n) for n in range(3))),
        )
        return struct(cells, csv_text.first_cells(content))

    for content, (cells, first_cells) in zip(texts, evaluate(spark, texts, parse_csv)):
        expected = [
            (record + [""] * 3)[:3]
            for record in csv.reader(io.StringIO(content, newline=""))
        ]
        assert cells == expected, content
        assert first_cells == [record[0] for record in expected], content


def test_csv_parsing_handles_large_cells_and_records(spark):
    content = '"' + '""x\n' * 200_000 + '"' + ",y" * 200_000 + "\nlast"
    assert evaluate(spark, [content], csv_text.first_cells) == [
        ['"x\n' * 200_000, "last"]
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.none() | st.text(' a,"\r\n\\#è', max_size=4), min_size=1, max_size=3
        ),
        min_size=20,
    )
)
def test_csv_rendering_matches_python(spark, records):
    expected = io.StringIO()
    csv.writer(expected).writerows(records)
    rendered = evaluate(spark, records, csv_text.render_record, "array<string>")
    assert "".join(record + "\r\n" for record in rendered) == expected.getvalue()


def test_stem_and_extension_match_splitext(spark):
    names = generate_all_strings("è.\n", 6)
    parts = evaluate(
        spark, names, lambda name: array(paths.stem(name), paths.extension(name))
    )
    assert parts == [list(posixpath.splitext(name)) for name in names]


@pytest.mark.parametrize("prefix", ["jobs/", "jobs", ""])
def test_resolve_key_matches_posixpath_join(spark, prefix):
    names = ["a.pdf", "sub/a.pdf", "/a.pdf"]
    keys = evaluate(spark, names, lambda name: paths.resolve_key(prefix, name))
    assert keys == [posixpath.join(prefix, name) for name in names]


def test_crm_time_parses_only_valid_timestamps_in_exact_format(spark):
    malformed = [
        "",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "2024-1-1 0:0:0",
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00\n",
        "2024-01-01T00:00:00",
        "２０２４-01-01 00:00:00",
    ]
    assert evaluate(spark, malformed, times.crm_time) == [None] * len(malformed)
    assert evaluate(spark, ["2024-02-29 23:59:59"], times.crm_time) == [
        datetime(2024, 2, 29, 23, 59, 59)
    ]


def test_parsers_return_null_for_year_zero(spark):
    assert evaluate(spark, ["0000-01-01", "2000-01-01"], times.crm_day) == [
        None,
        date(2000, 1, 1),
    ]
    timestamps = ["0000-01-01T00:00:00Z", "2000-01-01T00:00:00Z"]
    assert evaluate(spark, timestamps, times.zulu_time) == [None, datetime(2000, 1, 1)]


def test_strict_parsing_fails_on_malformed_but_not_on_null(spark):
    assert evaluate(
        spark, [None], lambda value: times.crm_time(value, strict=True)
    ) == [None]
    with pytest.raises(PySparkException, match="Malformed CRM time 'n/d'"):
        evaluate(spark, ["n/d"], lambda value: times.crm_time(value, strict=True))


def test_formatting_does_not_shift_timestamps_in_session_timezone_dst_gap(spark):
    timestamps = [datetime(2024, 10, 6, 2, 30), datetime(2024, 10, 6, 2, 30, 0, 120000)]
    assert evaluate(spark, timestamps, times.plain_text, "timestamp_ntz") == [
        str(ts) for ts in timestamps
    ]
    assert evaluate(spark, timestamps, times.iso_text, "timestamp_ntz") == [
        f"{ts.isoformat()}+00:00" for ts in timestamps
    ]
    assert evaluate(spark, timestamps[:1], times.loader_text, "timestamp_ntz") == [
        "2024-10-06T02:30:00.000+0000"
    ]


def test_timezone_aware_run_time_is_converted_to_utc():
    assert (
        times.format_run_timestamp(
            datetime(2024, 10, 31, 0, 30, tzinfo=timezone(timedelta(hours=1)))
        )
        == "20241030233000"
    )


def test_strip_removes_unicode_whitespace(spark):
    values = ["\u00a0\t a\n b\u3000", " \u2028", "x"]
    assert evaluate(spark, values, text.strip) == ["a\n b", "", "x"]


def test_stable_uuids_are_valid_and_deterministic(spark):
    first, repeated, other = evaluate(spark, ["a", "a", "b"], text.stable_uuid)
    assert first == repeated != other
    assert uuid.UUID(first).version == 3


def test_parse_json_strict_accepts_only_a_single_well_formed_value(spark):
    texts = [
        ' {"a":1} ',
        '{"a":1} x',
        '{"a":1},{}',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":',
        "null",
        "",
    ]
    texts += ['{"Id":"b"},{}] x', '{"a":1},null] junk', '{"a":1},{"end":"forged"}]']
    parsed = evaluate(
        spark,
        texts,
        lambda value: json_text.parse_json_strict(value, json_text.MEMBERS_TYPE),
    )
    assert parsed == [{"a": "1"}] + [None] * 11


def test_parse_object_preserves_numeric_literals(spark):
    numbers = [
        "1234567890123456789.25",
        "12345678.9",
        "1e400",
        "-0.50",
        "1E-7",
        "12345678901234567890123",
    ]
    texts = [
        f'{{"n": {number}, "in": [ {number}, {{"x": "1.5 \\" 2.5"}} ], "s": "{number}"}}'
        for number in numbers
    ]
    expected = [
        {"n": number, "in": f'[{number},{{"x":"1.5 \\" 2.5"}}]', "s": number}
        for number in numbers
    ]
    malformed = [
        "{1.5: 2}",
        '{"a": 01.5}',
        '{"a": 1.}',
        '{"a": 1.5.5}',
        '{"a": .5}',
        '{"a": 1e}',
    ]
    assert evaluate(spark, texts + malformed, json_text.parse_object) == expected + [
        None
    ] * len(malformed)


def test_get_string_member_distinguishes_strings_from_other_types_with_same_text(spark):
    non_strings = [7, -1.5e30, True, None, [1], {"a": 1}]
    values = [*non_strings, *map(json.dumps, non_strings), "", "02iAb", 'q"è']
    texts = [
        *(json.dumps({"Id": value}) for value in values),
        '{"id":"a"}',
        '{"Id":"a","Id":"b"}',
        '{"Id":"a","Id":1}',
    ]

    def extract_id(record):
        return json_text.get_string_member(
            record, json_text.parse_json_strict(record, json_text.MEMBERS_TYPE), "Id"
        )

    expected = (json.loads(record).get("Id") for record in texts)
    assert evaluate(spark, texts, extract_id) == [
        value if isinstance(value, str) else None for value in expected
    ]
