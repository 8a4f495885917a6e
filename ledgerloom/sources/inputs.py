"""Read input tables from ``<data_dir>/<name>.parquet``, always with an explicit schema."""

import copy
from collections.abc import Callable, Mapping
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.operators.labels import LabelDictionary, standard_rules
from ledgerloom.schemas import INPUT_SCHEMAS, LABEL_RULE_SCHEMA
from ledgerloom.sources import warc
from ledgerloom.sources.database import Database
from ledgerloom.sources.filesystem import Folder


class Inputs:
    """A directory of input tables, accessed by name, as in ``inputs["companies"]``.

    Tables mapped in the optional ``database`` are read over JDBC instead. Pages can also come from
    ``landed_pages.warc``, which may be a single WARC file or a directory of them.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, database: Database | None = None
    ):
        self.spark = spark
        self._database = database
        self._folder = Folder(spark, str(data_dir))
        self._replaced: Mapping[str, Callable[[], DataFrame]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]()
        if self._database and name in self._database.tables:
            return self._database.read_table(self.spark, name)
        if name == "landed_pages" and self._folder.exists(f"{name}.warc"):
            return warc.read_pages(self.spark, self._folder.path(f"{name}.warc"))
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        """Return the path of a table's Parquet file or directory."""
        return self._folder.path(f"{name}.parquet")

    def replacing(self, **tables: Callable[[], DataFrame]) -> Self:
        """Return a copy with the named tables overridden by the given loader functions."""
        inputs_copy = copy.copy(self)
        inputs_copy._replaced = {**self._replaced, **tables}
        return inputs_copy

    @cached_property
    def label_rules(self) -> DataFrame:
        """Label parsing rules: the ``label_rules`` table if present, or else the standard rules."""
        if self._folder.exists("label_rules.parquet"):
            return self.spark.read.schema(LABEL_RULE_SCHEMA).parquet(
                self.path("label_rules")
            )
        return standard_rules(self.spark)

    @property
    def dictionary(self) -> LabelDictionary:
        """The dictionary of known statement line items."""
        return LabelDictionary.load(self["label_dictionary"], self.label_rules)
