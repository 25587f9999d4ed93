"""Label and code files: every supported shape, the odd ones, and a brute-force check over the tables."""

from __future__ import annotations

import datetime
import logging

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardfuse.operators.keys import lookup_key_typing
from cardfuse.plans.fusion import latest_file_labels
from cardfuse.sources import json_files
from cardfuse.sources.tables import read_table
from tests import brute
from tests.rows import assert_same_rows

FILE_SCHEMA = "file_id bigint, path string, received_at timestamp_ntz, body string"
T0 = datetime.datetime(2019, 1, 1)


def files(spark, bodies, suffix=".json"):
    rows = []
    for i, b in enumerate(bodies):
        path, body = b if isinstance(b, tuple) else (f"labels/f{i}{suffix}", b)
        rows.append((i, path, T0 + datetime.timedelta(days=i), body))
    return spark.createDataFrame(rows, FILE_SCHEMA)


def labels(df):
    return sorted((r.transaction_id, r.target) for r in df.collect())


@pytest.mark.parametrize("body", ['{"1":"No","2":"Yes"}', '{\n  "1": "No",\n  "2": "Yes"\n}'])
def test_map_on_one_line_or_several(spark, body):
    assert labels(json_files.fraud_labels_scan(files(spark, [body]))) == [(1, "No"), (2, "Yes")]


@pytest.mark.parametrize("body,path", [
    ('[{"transaction_id":1,"target":"No"}]', "a.json"),
    ('{"transaction_id":1,"target":"No"}\n', "a.jsonl"),
    ('[{"transaction_id":"1","target":"No"}]', "a.json"),
])
def test_records(spark, body, path):
    assert labels(json_files.fraud_labels_scan(files(spark, [(path, body)]))) == [(1, "No")]


def test_records_keyed_by_id_are_aliased(spark):
    assert labels(json_files.fraud_labels_scan(files(spark, ['[{"id":1,"target":"No"}]']))) == [(1, "No")]


def test_wrapped_map_is_unwrapped(spark):
    out = json_files.fraud_labels_scan(files(spark, ['{"target":{"1":"No","2":"Yes"}}']))
    assert labels(out) == [(1, "No"), (2, "Yes")]


def test_repeated_key_keeps_last_value(spark):
    out = json_files.fraud_labels_scan(files(spark, ['{"1":"a","2":"x","1":"b"}']))
    assert labels(out) == [(1, "b"), (2, "x")]


@pytest.mark.parametrize("body,reason", [
    ("[]", "no_labels"), ("[1,2]", "no_labels"), ('{"1": "No", "2": "Ye', "malformed"),
    ('[{"transaction_id": 1, "target": "No"}, {"trans', "malformed"), ("", "malformed"),
])
def test_unusable_files_give_no_rows_and_a_warning(spark, caplog, body, reason):
    df = files(spark, [body])
    with caplog.at_level(logging.WARNING, logger="cardfuse"):
        assert labels(json_files.fraud_labels_scan(df)) == []
    assert any("unusable label file" in m for m in caplog.messages)
    report, quarantine = json_files.label_file_validation(df)
    row = report.collect()[0]
    assert (row.shape, row.labels, row.reason) == (None, 0, reason)
    assert quarantine.count() == 1


def test_jsonl_with_a_bad_line_is_malformed(spark):
    df = files(spark, [("x.jsonl", '{"transaction_id": 1, "target": "No"}\n{"transaction_id": 2,')])
    report, _ = json_files.label_file_validation(df)
    assert report.collect()[0].reason == "malformed"
    assert json_files.json_records_scan(df).count() == 0


def test_key_alias_per_file(spark):
    df = files(spark, ['[{"id":5,"target":"No"},{"target":"Yes"}]',
                       '[{"transaction_id":7,"id":8,"target":"No"},{"id":9,"target":"No"}]'])
    out = sorted((r.file_id, r.pos, r.transaction_id) for r in json_files.key_alias(df).collect())
    assert out == [(0, 0, "5"), (0, 1, None), (1, 0, "7"), (1, 1, None)]


def test_json_map_scan_keeps_keys_exactly(spark):
    df = files(spark, ['{" 1683": "a", "1683": "b", "59XX": "", "1": 2.5, "1": {"x": 1}}', "[1]", "{broken"])
    out = sorted((r.file_id, r.mcc, r.mcc_description) for r in json_files.json_map_scan(df, warn=False).collect())
    assert out == [(0, " 1683", "a"), (0, "1", '{"x":1}'), (0, "1683", "b"), (0, "59XX", "")]


def test_strings_that_hold_json_are_no_objects(spark):
    df = files(spark, [r'["{\"transaction_id\": 5}"]', r'{"7": "{\"8\": \"Yes\"}"}', r'{"7": {"8": "Yes"}}',
                       '[{"transaction_id": 1}, "x"]', r'{"7": {"8": "Yes"}, "9": "No"}'])
    assert json_files.json_records_scan(df).count() == 0
    assert json_files.key_alias(df).count() == 0
    got = sorted((r.file_id, r.transaction_id, r.target) for r in json_files.fraud_labels_scan(df).collect())
    assert got == [(1, 7, '{"8": "Yes"}'), (2, 8, "Yes"), (4, 7, '{"8":"Yes"}'), (4, 9, "No")]


def test_an_array_in_a_lines_file_is_records(spark):
    body = '[\n{"transaction_id": 1, "target": "No"},\n{"transaction_id": 2, "target": "Yes"}\n]'
    df = files(spark, [body, '[{"id": 3, "target": "No"}]', '[{"id": 4}'], suffix=".jsonl")
    assert [r.transaction_id for r in json_files.json_records_scan(df).orderBy("file_id", "pos").collect()] == ["1", "2", None]
    assert labels(json_files.fraud_labels_scan(df)) == [(1, "No"), (2, "Yes"), (3, "No")]
    report, _ = json_files.label_file_validation(df)
    assert [r.reason for r in report.orderBy("file_id").collect()] == [None, None, "malformed"]


def test_wrapped_map_keeps_the_order_of_its_keys(spark):
    # 7 and 07 are two keys of one transaction: the later one counts.
    df = files(spark, ['{"target": {"7": "No", "07": "Yes", "1": "a", "1": "b"}}', '{"t": {"5": "a"}, "t": {"6": "b"}}'])
    assert labels(latest_file_labels(df)) == [(1, "b"), (6, "b"), (7, "Yes")]


def test_label_files_are_parsed_over_many_tasks_once(spark):
    df = files(spark, ['{"1":"No"}'] * 40)
    scan = json_files.fraud_labels_scan(df, warn=False)
    assert scan.withColumn("task", F.spark_partition_id()).select("task").distinct().count() > 1
    assert scan.exceptAll(json_files.fraud_labels_scan(df)).count() == 0


# ---------------------------------------------------------------- brute force over the tables

@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fraud_labels_scan_matches_brute_force(spark, data_root, folder):
    label_files = read_table(spark, f"{data_root}/{folder}", "label_files")
    expected, shapes = [], {}
    for r in label_files.collect():
        shape, rows = brute.label_entries(r.path, r.body)
        shapes[r.file_id] = shape
        expected += [(r.file_id, t, v) for _, t, v in rows]
    got = [tuple(r) for r in json_files.fraud_labels_scan(label_files, warn=False).collect()]
    assert_same_rows(got, expected, "fraud_labels_scan")
    report, _ = json_files.label_file_validation(label_files)
    assert {r.file_id: r.shape for r in report.collect()} == shapes


def test_quarantine_tables_are_written(spark, sf001):
    import os

    from cardfuse import reports
    from tests.conftest import scratch_dir

    labels_q, amounts_q = f"{scratch_dir()}/labels", f"{scratch_dir()}/amounts"
    report = reports.label_file_validation(spark, sf001, quarantine=labels_q)
    assert spark.read.parquet(labels_q).count() == report.where("reason IS NOT NULL").count()
    parsed = reports.txn_amount_parse(spark, sf001, quarantine=amounts_q)
    assert spark.read.parquet(amounts_q).count() == parsed.where("NOT valid").count()
    assert os.path.exists(labels_q) and os.path.exists(amounts_q)


def test_key_typing_per_file(spark):
    df = json_files.object_keys(files(spark, ['{"1": "a", " 2 ": "b", "1": "c"}', '{"1": "a", "x": "b"}', "{}", "[1]"]))
    typing = {r.file_id: (r.key_type, r.codes) for r in lookup_key_typing(df, T.IntegerType()).collect()}
    assert typing == {0: ("BIGINT", 2), 1: ("STRING", 2), 2: ("BIGINT", 0)}
    text_fact = {r.file_id: r.key_type for r in lookup_key_typing(df, T.StringType()).collect()}
    assert text_fact == {0: "STRING", 1: "STRING", 2: "STRING"}


def test_one_object_in_a_lines_file_is_a_map(spark):
    df = files(spark, ['{"1":"No","2":"Yes"}\n', '{"id":3,"target":"No"}', '{"4":"No"}\n{"5":"No"}'], suffix=".jsonl")
    assert labels(json_files.fraud_labels_scan(df)) == [(1, "No"), (2, "Yes"), (3, "No")]
    report, _ = json_files.label_file_validation(df)
    assert [r.shape for r in report.orderBy("file_id").collect()] == ["map", "records_id", None]


def test_a_null_key_field_is_still_a_field(spark):
    df = files(spark, ['[{"transaction_id":null,"id":5,"target":"No"}]'])
    assert [r.transaction_id for r in json_files.key_alias(df).collect()] == [None]
    assert labels(json_files.fraud_labels_scan(df)) == [(None, "No")]


def test_the_later_of_two_files_labels_a_transaction(spark):
    df = files(spark, ['{"1":"No"}', '[{"transaction_id":"1","target":"Yes"}]'])
    assert [(r.transaction_id, r.target, r.file_id) for r in latest_file_labels(df).collect()] == [(1, "Yes", 1)]
