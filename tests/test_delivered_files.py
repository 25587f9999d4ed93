"""Rules for JSON files and exports that the corpus tables do not exercise; all files are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from cardfuse.plans.quality import duplicate_lookup_keys
from cardfuse.sources.json_files import fraud_labels_scan, json_map_scan
from cardfuse.sources.tables import Tables


def files(spark, *bodies, suffix="json"):
    return spark.createDataFrame([(i, f"f/{i}.{suffix}", datetime(2019, 1, 1 + i), b) for i, b in enumerate(bodies)],
                                 "file_id long, path string, received_at timestamp_ntz, body string")


def test_text_after_the_value_is_malformed(spark):
    given = files(spark, '{"0742":"Vet"} junk', '{"0742":"Vet"} {"1":"x"}', ' {"0743":"Bar"}\n')
    assert {r.file_id for r in json_map_scan(given).collect()} == {2}
    labels = files(spark, '{"1":"Yes"} junk', '[{"transaction_id":2,"target":"No"}] x', '{"3":"Yes"}')
    assert {r.transaction_id for r in fraud_labels_scan(labels, warn=False).collect()} == {3}


def test_same_label_in_two_files_is_two_versions(spark, sf0001):
    t = Tables(spark, sf0001)
    found = duplicate_lookup_keys(files(spark, '{"1":"Yes"}', '{"1":"Yes"}'), t.fraud_labels.limit(0), t.cards.limit(0), t.users.limit(0))
    assert [(r.source, r.key, r.rows, r.versions) for r in found.collect()] == [("file_labels", 1, 2, 2)]
