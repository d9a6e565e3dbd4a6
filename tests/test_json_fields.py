"""Typed JSON field reading against an independent Python reader, on odd payloads."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from feedload.functions.json import json_field, parse_doc
from feedload.operators.unpack import payload_defects, unpack_payload

FIELDS = [("n", "long"), ("i", "int"), ("s", "string"), ("d", "date"), ("t", "timestamp")]
DEFAULTS = {"long": 0, "int": 0, "string": "", "date": dt.date(1970, 1, 1),
            "timestamp": dt.datetime(1970, 1, 1)}

# Payloads made up for the test: valid, quoted numbers, wrong kinds, nulls, out of
# range values, impossible dates, truncated and non-object documents, escapes.
PAYLOADS = [
    '{"n":1,"i":2,"s":"x","d":"2024-02-29","t":"2024-03-01 10:11:12"}',
    '{"n":"12","i":"-3","s":"  spaced ","d":"2024-02-30","t":"2024-03-01T10:11:12"}',
    '{"n":12.5,"i":5000000000,"s":7,"d":20240101,"t":"2024-03-01 25:00:00"}',
    '{"n":null,"i":null,"s":null,"d":null,"t":null}',
    '{"n":99999999999999999999,"i":"2147483648","s":"\\u00e9\\t\\"q\\"","d":"2023-13-01"}',
    '{"n": 7 , "s" : "two spacing styles", "extra": {"nested": true}}',
    '{"n":-9223372036854775808,"i":-2147483648,"s":"","d":"0001-01-01"}',
    '{"n":"1 2","i":"+4","s":"ok","d":" 2024-01-01"}',
    '{"n":true,"i":[1],"s":{"a":1}}',
    '{"n":1,"i":2,"s":"trunc',
    '[1, 2, 3]',
    'null',
    '',
    '{"s":"日本語 — ü","n":"007"}',
    '{"n":1,"s":"first","n":2,"s":"last"}',
]


def python_reader(text: str, name: str, ftype: str):
    """Read one field the way the loader documents it, in plain Python."""
    try:
        doc = json.loads(text)
    except ValueError:
        return None
    if not isinstance(doc, dict) or name not in doc or doc[name] is None:
        return None
    value = doc[name]
    if ftype in ("long", "int"):
        bits = 63 if ftype == "long" else 31
        if isinstance(value, bool):
            return None
        if isinstance(value, int):
            number = value
        elif isinstance(value, str) and re.fullmatch(r"-?[0-9]+", value):
            number = int(value)
        else:
            return None
        return number if -(2 ** bits) <= number < 2 ** bits else None
    if ftype == "string":
        return value if isinstance(value, str) else None
    if ftype == "date":
        if isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            try:
                return dt.date.fromisoformat(value)
            except ValueError:
                return None
        return None
    if ftype == "timestamp":
        if isinstance(value, str) and re.fullmatch(
                r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", value):
            try:
                return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                return None
        return None
    raise AssertionError(ftype)


@pytest.fixture(scope="module")
def payloads(spark):
    return spark.createDataFrame([(i, p) for i, p in enumerate(PAYLOADS)], "k int, wf_data string")


@pytest.mark.parametrize("on_missing", ["default", "null"])
def test_fields_match_python_reader(payloads, on_missing):
    doc = parse_doc("wf_data")
    parsed = payloads.select("k", "wf_data", *[
        json_field(doc, name, ftype, on_missing).alias(name) for name, ftype in FIELDS])
    for row in parsed.collect():
        for name, ftype in FIELDS:
            want = python_reader(row["wf_data"], name, ftype)
            if want is None and on_missing == "default":
                want = DEFAULTS[ftype]
            assert row[name] == want, (row["wf_data"], name)


def test_unpack_removes_exact_copies_after_projection(spark):
    # Made-up envelope rows: two payloads that differ only in spacing read alike.
    env = spark.createDataFrame([
        (1, "f", "2024-01-01", '{"a":1,"b":"x"}'),
        (1, "f", "2024-01-01", '{"a": 1, "b": "x"}'),
        (1, "f", "2024-01-01", '{"a":"1","b":"x"}'),
        (2, "f", "2024-01-01", '{"a":1,"b":"x"}'),
        (1, "g", "2024-01-01", '{"a":1,"b":"x"}'),
    ], "wf_id bigint, wf_name string, wf_key string, wf_data string")
    rows = unpack_payload(env, "f", [("a", "long"), ("b", "string")]).collect()
    assert sorted((r["a"], r["b"], r["wf_id"]) for r in rows) == [(1, "x", 1), (1, "x", 2)]


def test_payload_defects_name_the_first_bad_field(spark):
    # Made-up envelope rows covering each kind of defect and a clean row.
    env = spark.createDataFrame([
        (1, "f", "k", '{"a":1,"b":"x"}'),
        (1, "f", "k", '{"a":"z","b":5}'),
        (1, "f", "k", '{"b":"x"}'),
        (1, "f", "k", '{"a":1,"b":'),
        (1, "f", "k", '{"a":1,"b":'),
        (1, "f", "k", '{"a":1,"b":null,"c":3}'),
        (1, "u", "k", 'not json'),
    ], "wf_id bigint, wf_name string, wf_key string, wf_data string")
    rows = payload_defects(env, {"f": [("a", "long"), ("b", "string")]}).collect()
    got = sorted((r["wf_data"], r["defect"], r["field"], r["copies"]) for r in rows)
    assert got == [
        ('{"a":"z","b":5}', "bad_value", "a", 1),
        ('{"a":1,"b":', "unparsable", None, 2),
        ('{"a":1,"b":null,"c":3}', "missing_field", "b", 1),
        ('{"b":"x"}', "missing_field", "a", 1),
    ]


def test_parse_counts_bytes_not_characters(spark):
    from feedload.functions.text import byte_length
    df = spark.createDataFrame([("é",), ("日本",), ("a",)], "s string")
    assert [r[0] for r in df.select(byte_length("s")).collect()] == [2, 6, 1]


def test_a_document_must_be_alone_and_numbers_whole(spark):
    from feedload.functions.json import json_field, parse_doc

    # Made-up damaged payloads: text or brackets after the object, and a number with a line end.
    texts = ['{"a":1} trailing', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1}}',
             '{"a":1}], [{"a":2}', '{"a":"12\\n"}', None, "", ' {"a":[1,2]} ', '{"a":7}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = rows.orderBy("i").select(parse_doc("t").isNotNull(), json_field(parse_doc("t"), "a", "int"))
    assert [tuple(r) for r in got.collect()] == [(False, 0)] * 6 + [
        (True, 0), (False, 0), (False, 0), (True, 0), (True, 7)]
