"""The dictionary of statement line items, and reports on the labels found in documents."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.literals import create_literal_df
from ledgerloom.schemas import (
    LABEL_RULE_SCHEMA,
    PERIOD_ENDING_LABEL,
    QUARTER_ENDING_LABEL,
    QUARTER_LABEL,
)

# Label, value type, and number of leading values to skip (a caption or wrapped label text).
# All other labels default to monetary values with none skipped.
STANDARD_RULES = (
    (PERIOD_ENDING_LABEL, "date", 1),
    (QUARTER_ENDING_LABEL, "date", 0),
    (QUARTER_LABEL, "text", 1),
    ("Net Income Applicable to", "money", 1),
)

_LABELS_PER_BLOCK = 500


@dataclass(frozen=True)
class LabelDictionary:
    """Known statement ``lines`` and label parsing ``rules``. Both may be arbitrarily large.

    A line has ``label``, ``display_name``, ``column_name`` and ``is_alias``. An alias is an
    alternative spelling of a line and shares its display name and column.
    """

    lines: DataFrame
    rules: DataFrame

    @classmethod
    def load(cls, lines: DataFrame, rules: DataFrame | None = None) -> Self:
        """Build a dictionary from ``lines`` without aliases, defaulting to the standard rules."""
        rules = standard_rules(lines.sparkSession) if rules is None else rules
        return cls(lines.withColumn("is_alias", F.lit(False)), rules)

    def with_aliases(self, mappings: DataFrame) -> Self:
        """Add each new ``label`` as an alias of its ``suggested_label``, in lines and rules."""
        alias_pairs = mappings.select(
            F.col("label").alias("alias"), F.col("suggested_label").alias("label")
        )

        def build_alias_rows(df: DataFrame) -> DataFrame:
            return (
                df.join(alias_pairs, "label")
                .drop("label")
                .withColumnRenamed("alias", "label")
            )

        lines = build_alias_rows(self.lines).withColumn("is_alias", F.lit(True))
        return self.extended(type(self)(lines, build_alias_rows(self.rules)))

    def extended(self, other: Self) -> Self:
        """Add the lines and rules from ``other``, keeping existing entries on label conflicts."""

        def append_missing(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            return existing.unionByName(
                incoming.join(existing.select("label"), "label", "left_anti")
            )

        return type(self)(
            append_missing(self.lines, other.lines),
            append_missing(self.rules, other.rules),
        )

    def checksum(self) -> Column:
        """Return a checksum of all lines and rules as a scalar subquery."""
        hashes = self.lines.select(F.xxhash64("*")).union(
            self.rules.select(F.xxhash64("*"))
        )
        return hashes.toDF("hash").agg(F.zeroifnull(F.bit_xor("hash"))).scalar()


def standard_rules(spark: SparkSession) -> DataFrame:
    """Return ``STANDARD_RULES`` as a DataFrame."""
    return create_literal_df(spark, STANDARD_RULES, LABEL_RULE_SCHEMA)


def field_catalog(raw: DataFrame) -> DataFrame:
    """List every label with its document count and sample values from the latest document."""
    labels = (
        raw.select("seq", F.explode(F.map_keys("data")).alias("label"))
        .groupBy("label")
        .agg(F.count("*").alias("n_documents"), F.max("seq").alias("last_seq"))
    )
    # Join the samples back afterwards to keep the value arrays out of the aggregation.
    sample = F.array_join(F.col("data")[F.col("label")], "|", "")
    return labels.join(
        raw.select(F.col("seq").alias("last_seq"), "data"), "last_seq"
    ).select(*labels.columns, sample.alias("sample_values"))


def suggest_label_mappings(
    raw: DataFrame, dictionary: LabelDictionary, max_distance: int = 6
) -> DataFrame:
    """Return each unknown label with its closest dictionary label by Levenshtein distance."""
    known = dictionary.lines.select("label")
    unknown = (
        raw.select("stock_symbol", F.explode(F.map_keys("data")).alias("label"))
        .join(known, "label", "left_anti")
        .groupBy("label")
        .agg(
            F.count("*").alias("n_documents"),
            F.count_distinct("stock_symbol").alias("n_symbols"),
        )
    )
    # The closest match can be at any distance, so join each distinct unknown label to every block.
    n_blocks = 1 + known.count() // _LABELS_PER_BLOCK
    blocks = known.groupBy(F.pmod(F.hash("label"), n_blocks).alias("block")).agg(
        F.collect_list("label").alias("known")
    )
    scored = F.transform(
        "known",
        lambda label: F.struct(
            F.levenshtein(F.lower("label"), F.lower(label)).alias("distance"),
            label.alias("label"),
        ),
    )
    suggestion = F.when(
        F.col("nearest.distance") <= max_distance, F.col("nearest.label")
    )
    return (
        unknown.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        .join(blocks, "block", "left")
        .groupBy(*unknown.columns)
        .agg(F.min(F.array_min(scored)).alias("nearest"))
        .select(
            *unknown.columns, "nearest.distance", suggestion.alias("suggested_label")
        )
    )
