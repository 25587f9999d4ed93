"""Parquet tables of an input folder, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardfuse import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; known tables use their declared schema.

    A declared schema keeps the column order and types stable and lets the
    Parquet scan prune columns and push filters down.
    """
    reader = spark.read
    schema = schemas.BY_TABLE.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy access to the tables of one input folder, each read at most once per plan."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def card_txns(self) -> DataFrame:
        return self["card_txns"]

    @property
    def cards(self) -> DataFrame:
        return self["cards"]

    @property
    def users(self) -> DataFrame:
        return self["users"]

    @property
    def fraud_labels(self) -> DataFrame:
        return self["fraud_labels"]

    @property
    def label_files(self) -> DataFrame:
        return self["label_files"]

    @property
    def mcc_files(self) -> DataFrame:
        return self["mcc_files"]
