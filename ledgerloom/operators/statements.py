"""Clean and validate raw statement documents, and reshape them into one statement per period.

A raw document maps each line item label to its values, one per period. Its lines are joined to the
label dictionary, parsed, and regrouped by the document's unique key; the remaining steps operate
within a single row.
"""

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions.dates import us_date
from ledgerloom.functions.numbers import parse_dollar_amounts
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.labels import LabelDictionary, standard_rules
from ledgerloom.operators.merge import top_n_per_key
from ledgerloom.operators.ordering import with_row_number
from ledgerloom.operators.projection import with_columns_evaluated_once
from ledgerloom.operators.quarantine import to_rejects
from ledgerloom.schemas import DOC_TYPES, DURATIONS

# (duration, doc_type) of a company's statements, in fetch order.
SLOTS = tuple(product(DURATIONS, DOC_TYPES))


def distinct_symbols(raw: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols that have a document of any kind."""
    return raw.select("stock_symbol").dropna().distinct()


def filter_statements(raw: DataFrame, selections: Mapping[str, Column]) -> DataFrame:
    """Apply named filters in one scan, returning a row per ``selection`` and matching document."""
    matched = F.array(
        *(F.when(condition, name) for name, condition in selections.items())
    )
    return raw.select(F.explode(matched).alias("selection"), "*").dropna(
        subset="selection"
    )


def document_shape() -> Column:
    """Classify a document as ``statement`` (has data), ``eps`` (has a date or EPS) or ``bare``."""
    has_eps = F.col("period_ending").isNotNull() | F.col("eps").isNotNull()
    return (
        F.when(F.col("data").isNotNull(), "statement")
        .when(has_eps, "eps")
        .otherwise("bare")
    )


def describe_documents(raw: DataFrame) -> DataFrame:
    """Replace ``data`` with the document's ``shape`` and its label and token counts."""
    token_arrays = F.map_values("data")
    counts = {
        "n_labels": F.array_size(token_arrays),
        "n_tokens": F.array_size(F.flatten(F.array_compact(token_arrays))),
    }
    return raw.withColumns({"shape": document_shape(), **counts}).drop("data")


def with_roles(raw: DataFrame, all_documents: DataFrame | None = None) -> DataFrame:
    """Add each document's ``role``, and infer the duration and type of untyped statements.

    Early crawls stored no type: a symbol's first six documents are its statements, in ``SLOTS``
    order, and the rest are EPS records. Only those six are selected and joined back on the unique
    ``seq``, so a symbol with many documents does not skew the join. If ``raw`` is a subset of
    ``all_documents``, positions are computed over the full set.
    """
    untyped = _untyped_keys(raw if all_documents is None else all_documents)
    leading = top_n_per_key(untyped, ["stock_symbol"], ["seq"], len(SLOTS), "position")
    is_complete = F.count("*").over(Window.partitionBy("stock_symbol")) == len(SLOTS)
    slots = leading.select("seq", "position", is_complete.alias("_complete"))
    return _with_positional_role(raw.join(slots, "seq", "left")).drop("position")


def classify_by_position(raw: DataFrame) -> DataFrame:
    """Return each document's role, type and ``position`` among its symbol's untyped documents."""
    numbered = with_row_number(
        _untyped_keys(raw), ["stock_symbol"], ["seq"], "position"
    )
    is_complete = (F.count("*") >= len(SLOTS)).alias("_complete")
    symbols = _untyped_keys(raw).groupBy("stock_symbol").agg(is_complete)
    non_positional = raw.filter(~is_untyped()).select(
        "seq", "stock_symbol", "duration", "doc_type"
    )
    documents = non_positional.unionByName(
        lookup(numbered, symbols, ["stock_symbol"]), allowMissingColumns=True
    )
    return _with_positional_role(
        documents.withColumn("position", F.col("position").cast("int"))
    ).select("seq", "stock_symbol", "position", "role", *_slot_columns(F.col("role")))


def clean_cells(raw: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Return one row per token, parsed by its label's rule, with an ``error`` if parsing fails."""
    kind = F.col("value_kind")
    lines = _apply_label_rules(
        raw.select("seq", "mult", F.explode("data").alias("label", "tokens")),
        standard_rules(raw.sparkSession) if rules is None else rules,
    )
    money_tokens = F.when(kind == "money", F.col("tokens")).otherwise(F.array())
    token = F.col("cell.tokens")
    unscaled_amount = F.col("cell.printed")
    cells = (
        with_columns_evaluated_once(lines, printed=parse_dollar_amounts(money_tokens))
        .select(
            "*", F.posexplode(F.arrays_zip("tokens", "printed")).alias("idx", "cell")
        )
        .withColumn("date_value", F.when(kind == "date", us_date(token)))
    )
    error = F.when((kind == "date") & F.col("date_value").isNull(), "bad_date").when(
        (kind == "money") & unscaled_amount.isNull(), "bad_amount"
    )
    return cells.select(
        "seq",
        "label",
        "idx",
        token.alias("token"),
        kind,
        (unscaled_amount * F.col("mult")).alias("amount"),
        "date_value",
        error.alias("error"),
    )


def validate_statements(raw: DataFrame, dictionary: LabelDictionary) -> DataFrame:
    """Run ``validate_documents`` on a full collection, classifying untyped ones by position."""
    return validate_documents(with_roles(raw), dictionary)


def validate_documents(documents: DataFrame, dictionary: LabelDictionary) -> DataFrame:
    """Parse documents that have a ``role``, and add a ``status``: ok, eps or the first error.

    Documents are keyed by ``seq``, plus ``pos`` if present. The output includes the parsed
    ``lines`` that ``rename_labels`` needs. Labels that share a display name are deduplicated,
    keeping the canonical label, or else the first alias.
    """
    header_cols = ["seq", "pos", "stock_symbol", "role", "duration", "doc_type", "mult"]
    header_cols = [name for name in header_cols if name in documents.columns]
    data = F.when(F.col("role") == "statement", F.col("data"))
    exploded = documents.select(
        *header_cols, F.explode_outer(data).alias("label", "tokens")
    )
    mapped = _apply_label_rules(exploded, dictionary.rules).join(
        dictionary.lines, "label", "left"
    )

    kind = F.col("value_kind")
    tokens = F.col("tokens")
    amounts = F.transform(
        parse_dollar_amounts(tokens), lambda amount: amount * F.col("mult")
    )
    line_struct = F.struct(
        "display_name",
        "is_alias",
        "label",
        "column_name",
        F.size(tokens).alias("length"),
        F.when(kind == "date", F.transform(tokens, us_date)).alias("dates"),
        F.when(kind == "text", tokens).alias("texts"),
        F.when(kind == "money", amounts).alias("amounts"),
    )
    grouped = mapped.groupBy(*header_cols).agg(
        F.sort_array(
            F.collect_list(F.when(F.col("label").isNotNull(), line_struct))
        ).alias("all_lines")
    )

    def is_first_occurrence(line: Column, index: Column) -> Column:
        is_duplicate = (
            line["display_name"] == F.get("all_lines", index - 1)["display_name"]
        )
        return ~is_duplicate.eqNullSafe(True)

    def has_null(field: str) -> Column:
        return F.exists(
            F.col("lines")[field], lambda values: F.exists(values, lambda x: x.isNull())
        )

    unknown_labels = F.filter("all_lines", lambda line: line["display_name"].isNull())[
        "label"
    ]
    parsed = with_columns_evaluated_once(
        grouped,
        lines=F.filter("all_lines", is_first_occurrence),
        unknown_labels=F.array_distinct(unknown_labels),
    )
    has_valid_type = F.col("duration").isin(*DURATIONS) & F.col("doc_type").isin(
        *DOC_TYPES
    )
    status = (
        F.when(F.col("role") != "statement", F.col("role"))
        .when(~has_valid_type.eqNullSafe(True), "bad_type")
        .when((F.size("lines") == 0) | F.col("mult").isNull(), "no_data")
        .when(has_null("dates"), "bad_date")
        .when(has_null("amounts"), "bad_amount")
        .when(F.size("unknown_labels") > 0, "unknown_label")
        .when(F.array_min("lines.length") != F.array_max("lines.length"), "ragged")
        .otherwise("ok")
    )
    n_periods = F.when(F.col("status") == "ok", F.array_max("lines.length"))
    validated = with_columns_evaluated_once(parsed, status=status).withColumn(
        "n_periods", n_periods
    )
    return validated.drop("role", "all_lines")


def rename_labels(validated: DataFrame) -> DataFrame:
    """Return ``ok`` documents with date and quarter arrays, and ``amounts`` by display name."""

    def get_line(column_name: str) -> Column:
        return F.get(
            "lines", F.array_position("lines.column_name", column_name).cast("int") - 1
        )

    money_lines = F.filter("lines", lambda line: line["amounts"].isNotNull())
    valid = with_columns_evaluated_once(
        validated.filter(F.col("status") == "ok"), money=money_lines
    )
    value_cols = {
        "period_endings": get_line("period_ending")["dates"],
        "quarter_endings": get_line("quarter_ending")["dates"],
        "quarter_labels": get_line("quarter")["texts"],
        "amounts": F.map_from_arrays("money.display_name", "money.amounts"),
    }
    return with_columns_evaluated_once(valid, **value_cols).drop("lines", "money")


def transpose_statements(documents: DataFrame) -> DataFrame:
    """Explode each validated document into one statement per array index ``idx``."""

    def build_period(idx: Column) -> Column:
        return F.struct(
            F.get("period_endings", idx).alias("period_ending"),
            F.get("quarter_endings", idx).alias("quarter_ending"),
            F.get("quarter_labels", idx).alias("quarter_label"),
            F.transform_values("amounts", lambda _, values: F.get(values, idx)).alias(
                "amounts"
            ),
        )

    periods = F.transform(F.sequence(F.lit(0), F.col("n_periods") - 1), build_period)
    key_cols = [name for name in ("seq", "pos") if name in documents.columns]
    return (
        documents.filter(F.col("n_periods") > 0)
        .select("*", F.posexplode(periods).alias("idx", "period"))
        .select(
            *key_cols, "idx", "stock_symbol", "duration", "doc_type", "mult", "period.*"
        )
    )


def to_statements(validated: DataFrame) -> DataFrame:
    """Convert the documents with status ``ok`` into per-period statements."""
    return transpose_statements(rename_labels(validated))


def eps_documents(raw: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the raw EPS documents that follow a symbol's six untyped statements."""
    eps_keys = validated.filter(F.col("status") == "eps").select("seq")
    return raw.filter(is_untyped()).join(eps_keys, "seq", "left_semi")


def reclassifiable_documents(raw: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the documents that late-arriving data could reclassify. EPS records never change."""
    non_eps_keys = validated.filter(F.col("status") != "eps").select("seq")
    return raw.filter(is_untyped()).join(non_eps_keys, "seq", "left_semi")


def verdicts(validated: DataFrame, dictionary: LabelDictionary) -> DataFrame:
    """Return each document's ``status``, with the type and dictionary version used to validate."""
    version = dictionary.checksum().alias("dictionary")
    return validated.select(
        "seq",
        "stock_symbol",
        "status",
        *_slot_columns(_role_from_status("status")),
        version
    )


def find_pending_documents(
    documents: DataFrame, previous_results: DataFrame, dictionary: LabelDictionary
):
    """Find documents whose validation result is missing or stale, joined to any previous result.

    ``documents`` must already have roles. Only keys and types are read, not the ``data`` column.
    """
    previous_role = _role_from_status("status")
    role = F.col("role")
    current = documents.select("seq", F.struct(role, *_slot_columns(role)).alias("now"))
    is_reclassified = F.col("now") != F.struct(
        previous_role.alias("role"), "duration", "doc_type"
    )
    is_retryable = (previous_role == "statement") & (F.col("status") != "ok")
    is_stale = is_reclassified | (
        is_retryable & (F.col("dictionary") != dictionary.checksum())
    )
    return (
        current.join(previous_results, "seq", "left")
        .filter(F.col("status").isNull() | is_stale)
        .drop("now")
    )


def statement_rejects(validated: DataFrame, stage: str) -> DataFrame:
    """Return documents that are neither ok nor EPS as rejects, with unknown labels as detail."""
    rejected = validated.filter(~F.col("status").isin("ok", "eps"))
    detail = F.nullif(F.array_join("unknown_labels", "|"), F.lit(""))
    return to_rejects(rejected, stage, F.col("status"), detail=detail)


def is_untyped() -> Column:
    """Check whether a document must be classified by its position within its symbol."""
    return F.col("stock_symbol").isNotNull() & F.col("doc_type").isNull()


def _role_from_status(status_col: str) -> Column:
    is_role = F.col(status_col).isin("no_symbol", "too_few_documents", "eps")
    return F.when(is_role, F.col(status_col)).otherwise("statement")


def _slot_columns(role: Column) -> list[Column]:
    """Return the ``duration`` and ``doc_type`` columns, null unless the role is ``statement``."""
    return [
        F.when(role == "statement", F.col(n)).alias(n) for n in ("duration", "doc_type")
    ]


def _untyped_keys(raw: DataFrame) -> DataFrame:
    return raw.filter(is_untyped()).select("seq", "stock_symbol")


def _with_positional_role(documents: DataFrame) -> DataFrame:
    """Derive role and type from a document's ``position`` and its symbol's ``_complete`` flag."""
    has_slot = F.col("_complete") & (F.col("position") <= len(SLOTS))
    role = (
        F.when(F.col("stock_symbol").isNull(), "no_symbol")
        .when(F.col("doc_type").isNotNull() | has_slot, "statement")
        .when(~F.col("_complete"), "too_few_documents")
        .otherwise("eps")
    )
    inferred_cols = {
        name: F.when(has_slot, F.get(F.lit(values), F.col("position") - 1)).otherwise(
            F.col(name)
        )
        for name, *values in zip(("duration", "doc_type"), *SLOTS)
    }
    return documents.withColumns({**inferred_cols, "role": role}).drop("_complete")


def _apply_label_rules(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each line's ``value_kind`` and drop its leading ``tokens``. Null arrays become empty."""
    tokens = F.col("tokens")
    value_tokens = F.coalesce(
        F.slice(tokens, F.col("n_dropped") + 1, F.size(tokens)), tokens, F.array()
    )
    return lines.join(rules, "label", "left").withColumns(
        {"value_kind": F.coalesce("value_kind", F.lit("money")), "tokens": value_tokens}
    )
