"""Raw JSON files held one per row (``file_id, path, received_at, body``).

Label and code files arrive as whole JSON documents. Each document is parsed
once, inside the task that holds its row, so the work spreads over files; no
document is read by the Spark driver. Shapes:

* records: a JSON array of objects, or a ``.jsonl`` file whose non-empty lines
  are objects;
* map: one JSON object ``{key: value}``; an object with a single key whose
  value is itself an object is unwrapped first (``{"target": {...}}``);
* records keyed by ``id`` instead of ``transaction_id``.

A ``.jsonl`` file with one object and neither of these fields is a map.

The declared type of a parse tells objects from strings that merely hold JSON
text: a string is no map, so it never becomes a record or a wrapped map.

A key repeated inside one object keeps its last value. That is resolved inside
the row by sorting the entries by (key, position) and keeping the last entry of
each run, which is O(n log n) per document and needs no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardfuse import schemas
from cardfuse.session import staged

log = logging.getLogger("cardfuse")

_MAP = "map<string,string>"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# An object whose first value is an object too. Possessive, so that long keys need no deep recursion.
_WRAPPED = r'^\s*\{\s*"(?:[^"\\]++|\\.)*+"\s*:\s*\{'


def _starts(c: Column, ch: str) -> Column:
    """True when the first non-blank character of the text is ``ch`` (reads only the leading blanks)."""
    return F.regexp_extract(c, r"^\s*(\S)", 1) == F.lit(ch)


def _blank(c: Column) -> Column:
    return ~c.rlike(r"\S")


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _only_value(c: Column, kind: str) -> Column:
    """The text parsed as one JSON value of type ``kind``.

    NULL when it is of another type or malformed, or when more text follows: an array around the text
    makes that an error or a second element.
    """
    values = F.from_json(F.concat(F.lit("["), c, F.lit("]")), f"array<{kind}>", _STRICT)
    return _bind(values, lambda v: F.when(F.size(v) == 1, v[0]))


def _as_object(c: Column) -> Column:
    """The text parsed as one JSON object (NULL when it is anything else)."""
    return F.when(_starts(c, "{"), _only_value(c, _MAP))


def _is_json(c: Column) -> Column:
    """True when the text is one valid JSON value."""
    values = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", _STRICT)
    return F.coalesce(F.size(values) == 1, F.lit(False))


def _last_per_key(m: Column) -> Column:
    """Entries ``struct(k, p, v)`` of a parsed map, one per distinct key, the last occurrence.

    The entries are sorted by (key, position) and each is paired with its
    successor; an entry is kept when the successor has another key. Lambdas
    only read their own argument, so nothing is recomputed per element.
    """
    zipped = F.arrays_zip(F.map_keys(m), F.sequence(F.lit(0), F.size(m) - 1), F.map_values(m))
    entries = F.transform(zipped, lambda z: F.struct(z["0"].alias("k"), z["1"].alias("p"), z["2"].alias("v")))
    ordered = F.array_sort(entries)
    pairs = F.arrays_zip(ordered, F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1))))
    last = F.filter(pairs, lambda x: x["1"].isNull() | (x["1"]["k"] != x["0"]["k"]))
    return F.when(F.size(m) > 0, F.transform(last, lambda x: x["0"])).otherwise(F.array().cast(
        "array<struct<k:string,p:int,v:string>>"))


def _all_objects(records: Column) -> Column:
    """The parsed records, or NULL when one of them is no object."""
    return _bind(records, lambda r: F.when(F.forall(r, lambda x: x.isNotNull()), r))


def _lines(body: Column) -> Column:
    """The non-empty lines of a JSON Lines file."""
    return F.filter(F.split(body, "\n"), lambda line: ~_blank(line))


def spread(files: DataFrame) -> DataFrame:
    """Spread file rows over the cluster before they are parsed, which costs far more than the shuffle.

    One Parquet row group of raw documents is read by a single task otherwise. The number of partitions
    is given, since adaptive execution would merge small ones, however long their parse takes.
    """
    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(partitions, "file_id")


def parse_files(files: DataFrame) -> DataFrame:
    """Per file its parsed form, each body parsed once.

    Columns added, at most one of the first two set: ``inner`` (the entries of an object wrapped in an
    object with one key), ``recs`` (array of record maps: a body that is an array of objects, or a JSON
    Lines file of objects) and ``obj`` (map of the whole body when it is one object, not wrapped).
    """
    body, lines_file = F.col("body"), F.lower("path").endswith(".jsonl")
    wrapped = F.when(body.rlike(_WRAPPED), _only_value(body, f"map<string,{_MAP}>"))
    one_key = _bind(wrapped, lambda m: F.when(
        (F.size(F.array_distinct(F.map_keys(m))) == 1)
        & ~(lines_file & F.map_keys(m)[0].isin("transaction_id", "id")), F.element_at(F.map_values(m), -1)))
    recs = (F.when(F.col("inner").isNotNull(), None)
            .when(_starts(body, "["), _all_objects(_only_value(body, f"array<{_MAP}>")))
            .when(lines_file, _all_objects(F.transform(_lines(body), _as_object))))
    obj = (F.when(F.col("inner").isNotNull(), None)
           .when(F.col("recs").isNull(), _as_object(body))
           .when(lines_file & (F.size("recs") == 1) & _starts(body, "{"), F.col("recs")[0]))
    return (spread(files).withColumn("inner", one_key).withColumn("recs", recs).withColumn("obj", obj))


def _some_record_has(key: str) -> Column:
    return F.exists("recs", lambda r: F.map_contains_key(r, key))


def _label_shape(parsed: DataFrame) -> DataFrame:
    has = _some_record_has
    one_record = F.coalesce(F.lower("path").endswith(".jsonl") & has("id"), F.lit(False))
    shape = (F.when(has("transaction_id"), F.lit("records"))
             .when(F.col("inner").isNotNull() | (F.col("obj").isNotNull() & ~one_record), F.lit("map"))
             .when(has("id"), F.lit("records_id")))
    return parsed.withColumn("shape", shape).withColumn("label_map", F.coalesce("inner", "obj"))


def classify_label_files(label_files: DataFrame) -> DataFrame:
    """One row per label file: ``file_id, path, received_at, shape, reason`` plus parsed forms.

    ``shape`` is ``records``, ``map`` or ``records_id`` (NULL when unusable);
    ``reason`` is NULL when usable, ``malformed`` when the body (or a line of
    a JSON Lines file) is not valid JSON, ``no_labels`` when it parses but fits
    no shape.
    """
    # Only bodies that fit no shape are parsed again, to tell malformed ones from the rest.
    lines_file = F.lower("path").endswith(".jsonl") & ~_starts(F.col("body"), "[")
    valid = F.when(lines_file, F.forall(_lines(F.col("body")), _is_json)).otherwise(_is_json(F.col("body")))
    reason = F.when(F.col("shape").isNull(), F.when(valid, F.lit("no_labels")).otherwise(F.lit("malformed")))
    return _label_shape(parse_files(label_files)).withColumn("reason", reason)


def _label_entries() -> Column:
    """Array of label entries ``struct(p, t, i, v)`` of a classified file (NULL when unusable).

    ``t`` and ``i`` hold a record's transaction_id and id fields; map entries
    carry their key in both. The key is chosen per file after exploding.
    """
    record_entries = F.transform(
        "recs",
        lambda r, i: F.struct(i.alias("p"), r["transaction_id"].alias("t"), r["id"].alias("i"),
                              r["target"].alias("v")),
    )
    map_entries = F.transform(
        _last_per_key(F.col("label_map")),
        lambda e: F.struct(e["p"].alias("p"), e["k"].alias("t"), e["k"].alias("i"), e["v"].alias("v")),
    )
    return (F.when(F.col("shape").isin("records", "records_id"), record_entries)
            .when(F.col("shape") == "map", map_entries))


LABEL_ROW = ("file_id", "received_at", "pos", "transaction_id", "target")


def _label_rows(label_files: DataFrame) -> DataFrame:
    """A row per label, and one without ``pos`` for a file that yields none: ``path, reason`` and :data:`LABEL_ROW`."""
    key = F.when(F.col("shape") == "records_id", F.col("e.i")).otherwise(F.col("e.t"))
    return (classify_label_files(label_files)
            .select("file_id", "path", "received_at", "shape", "reason", F.explode_outer(_label_entries()).alias("e"))
            .select("file_id", "path", "received_at", "reason", F.col("e.p").alias("pos"),
                    key.try_cast("bigint").alias("transaction_id"), F.col("e.v").alias("target")))


def warn_unusable(classified: DataFrame, kind: str = "label file") -> None:
    """Log one warning per unusable file.

    Only ids, paths and reasons reach the Spark driver, one part of the table at a time.
    """
    for row in classified.where("reason IS NOT NULL").select("file_id", "path", "reason").toLocalIterator():
        log.warning("unusable %s %s (%s): %s", kind, row.file_id, row.path, row.reason)


def scan_label_entries(label_files: DataFrame, warn: bool = False) -> DataFrame:
    """Label entries with their ordering columns: :data:`LABEL_ROW`.

    With ``warn`` the labels are written once below the checkpoint root; the warnings and every later
    reader of the result, such as a test for labels and a join, read that table.
    """
    rows = _label_rows(label_files)
    if warn:
        rows = staged(rows, "label-files")
        warn_unusable(rows)
    return rows.where(F.col("pos").isNotNull()).select(*LABEL_ROW)


def fraud_labels_scan(label_files: DataFrame, warn: bool = True) -> DataFrame:
    """Normalise label files of any supported shape into ``file_id, transaction_id, target``.

    ``transaction_id`` is the key or field converted to BIGINT; ``target`` is
    the value's text unchanged. Unusable files give no rows and a warning.
    """
    return scan_label_entries(label_files, warn).select("file_id", "transaction_id", "target")


def label_file_validation(label_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per file: shape, the number of labels it yields and why it is unusable.

    Returns ``(report, quarantine)``; the quarantine holds the unusable files,
    whole, with their reason.
    """
    classified = classify_label_files(label_files)
    report = classified.select(
        "file_id", "path", "shape",
        F.when(F.col("shape").isNotNull(), F.size(_label_entries())).otherwise(F.lit(0))
        .cast("bigint").alias("labels"),
        "reason")
    quarantine = classified.where(F.col("reason").isNotNull()).select(
        "file_id", "path", "received_at", "body", "reason")
    return report, quarantine


def json_records_scan(label_files: DataFrame) -> DataFrame:
    """One row per JSON record of each file holding records: ``file_id, pos, transaction_id, id, target``.

    Record fields are returned as text: a JSON string's content or a number's
    digits, NULL when absent or null. Files of any other form give no rows.
    """
    # posexplode gives no rows for a NULL or empty array; a filter here would be pushed
    # below the parse and repeat it.
    parsed = parse_files(label_files)
    return (parsed.select("file_id", F.posexplode("recs").alias("pos", "r"))
            .select(
                "file_id",
                F.col("pos").cast("int").alias("pos"),
                F.col("r")["transaction_id"].alias("transaction_id"),
                F.col("r")["id"].alias("id"),
                F.col("r")["target"].alias("target"),
            ))


def key_alias(label_files: DataFrame, key: str = "transaction_id", alias: str = "id") -> DataFrame:
    """One row per JSON record with ``alias`` as its key when no record of the file has a field ``key``.

    A field that is present but null counts as present. Returns ``file_id, pos, <key>, target``.
    """
    parsed = parse_files(label_files).withColumn("keyed", _some_record_has(key))
    record = F.col("r")
    return (parsed.select("file_id", "keyed", F.posexplode("recs").alias("pos", "r"))
            .select("file_id", F.col("pos").cast("int").alias("pos"),
                    F.when(F.col("keyed"), record[key]).otherwise(record[alias]).alias(key), record["target"].alias("target")))


def classify_object_files(files: DataFrame) -> DataFrame:
    """Files whose whole body is one JSON object; adds ``obj`` and ``reason``."""
    parsed = files.select("*", _as_object(F.col("body")).alias("obj"))
    reason = (F.when(F.col("obj").isNotNull(), F.lit(None).cast("string"))
              .when(_is_json(F.col("body")), F.lit("not_object"))
              .otherwise(F.lit("malformed")))
    return parsed.withColumn("reason", reason)


def object_keys(files: DataFrame) -> DataFrame:
    """``file_id, keys``: the distinct keys, as written, of each file that is one JSON object."""
    found = F.when(F.col("obj").isNotNull(), F.array(F.array_distinct(F.map_keys("obj"))))
    return classify_object_files(files).select("file_id", F.explode(found).alias("keys"))


def json_map_scan(files: DataFrame, key_name: str = "mcc", value_name: str = "mcc_description",
                  warn: bool = True) -> DataFrame:
    """One row per distinct key of each one-object file: ``file_id, <key>, <value>``.

    Keys are kept exactly as written (spaces included); a repeated key keeps
    its last value; string values give their content, others their JSON text.
    Files that are not one JSON object give no rows and a warning.
    """
    entries = F.when(F.col("obj").isNotNull(), _last_per_key(F.col("obj")))
    parsed = classify_object_files(files).select("file_id", "path", "reason", entries.alias("entries"))
    if warn:
        parsed = staged(parsed, "object-files")
        warn_unusable(parsed, "object file")
    return (parsed
            .select("file_id", F.explode("entries").alias("e"))
            .select("file_id", F.col("e.k").alias(key_name), F.col("e.v").alias(value_name)))


def code_list(mcc_files: DataFrame, path: str = schemas.CURRENT_CODE_LIST, warn: bool = False) -> DataFrame:
    """The code list of one file path (the latest received file of that path): ``mcc, mcc_description``.

    Keys stay text; see :func:`cardfuse.operators.keys.key_align` to type them.
    """
    from pyspark.sql import Window

    chosen = mcc_files.where(F.col("path") == path)
    latest = F.max("received_at").over(Window.partitionBy("path"))
    chosen = chosen.withColumn("_latest", latest).where(F.col("received_at") == F.col("_latest")).drop("_latest")
    return json_map_scan(chosen, warn=warn).select("mcc", "mcc_description")
