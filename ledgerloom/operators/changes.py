"""Field-level change logs with the old and new value of each field that a record changed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.literals import string_array_literal
from ledgerloom.operators import feed
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.merge import ARRIVAL_ORDER, latest
from ledgerloom.operators.ordering import with_lag
from ledgerloom.schemas import CORE_KEY, CORE_VALUES, DOUBLE, STRING, make_schema
from ledgerloom.scratch import checkpoint

LOGGED_KINDS = ("core", "sector", "company")
CHANGE_KEY = (*ARRIVAL_ORDER, "field")

# In the combined log: the key of the row a field belongs to, and the struct for non-null values.
SUBJECT_KEY = ("entity", "entity_key", "period_ending", "duration")
VALUE_TYPE = make_schema(number=DOUBLE, text=STRING)

_ENTITY_KEY = SUBJECT_KEY[:2]


def change_log(
    snapshot: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``updates`` (``field``, ``new_value``) that differ from the previous value.

    ``snapshot`` has one row per key, with the initial values in the ``fields`` map. The comparison
    is null-safe.
    """
    return _drop_noop_changes(_with_old_values(snapshot, updates.distinct(), key))


def core_change_log(core: DataFrame, records: DataFrame) -> DataFrame:
    """Return the changes that feed ``records`` make to core statements."""
    return change_log(
        _pack_fields(core, CORE_KEY, CORE_VALUES), _core_assignments(records), CORE_KEY
    )


def directory_change_log(
    sectors: DataFrame, companies: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the sector and company renames and sector reassignments made by ``records``."""
    return change_log(
        _to_entity_rows(sectors, companies),
        _directory_assignments(records),
        _ENTITY_KEY,
    )


def starting_values(
    core: DataFrame, sectors: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return the initial ``fields`` per ``SUBJECT_KEY`` for all logged kinds."""
    statements = _with_subject_key(
        _pack_fields(core, CORE_KEY, CORE_VALUES)
    ).withColumn(
        "fields",
        F.transform_values("fields", lambda _, value: _to_value_struct(number=value)),
    )
    entities = _to_entity_rows(sectors, companies).withColumn(
        "fields",
        F.transform_values("fields", lambda _, value: _to_value_struct(text=value)),
    )
    return statements.unionByName(entities, allowMissingColumns=True)


def assignments(records: DataFrame) -> DataFrame:
    """Return the distinct field assignments of all logged kinds, with subject key and value."""
    value = F.col("new_value")
    numeric_updates = _with_subject_key(_core_assignments(records)).withColumn(
        "new_value", _to_value_struct(number=value)
    )
    text_updates = _directory_assignments(records).withColumn(
        "new_value", _to_value_struct(text=value)
    )
    return numeric_updates.unionByName(
        text_updates, allowMissingColumns=True
    ).distinct()


def replay_assignments(
    snapshot: DataFrame, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Replay the ``incoming`` assignments and any ``existing`` ones affected by late arrivals.

    Each returned row has its ``old_value``. Of the assignments preceding a field's first incoming
    record, only the latest is needed, and it is selected before the shuffle.
    """
    field_key = [*SUBJECT_KEY, "field"]
    position = F.struct(*ARRIVAL_ORDER)
    replay_starts = incoming.groupBy(*field_key).agg(F.min(position).alias("since"))
    affected = lookup(existing, replay_starts, field_key, "inner")
    affected = affected.withColumn("stands", position < F.col("since")).drop("since")
    updates = (
        incoming.withColumn("stands", F.lit(False))
        .unionByName(affected.filter(~F.col("stands")))
        .unionByName(latest(affected.filter("stands"), field_key, ARRIVAL_ORDER))
    )
    replayed = _with_old_values(snapshot, checkpoint(updates), SUBJECT_KEY)
    return replayed.filter(~F.col("stands")).drop("stands")


def to_change_log_entries(replayed: DataFrame) -> DataFrame:
    """Drop no-op assignments and split the values into separate numeric and text columns."""
    return _drop_noop_changes(replayed).select(
        *CHANGE_KEY,
        *SUBJECT_KEY,
        *(
            F.col(f"{prefix}_value.number").alias(f"{prefix}_value")
            for prefix in ("old", "new")
        ),
        *(
            F.col(f"{prefix}_value.text").alias(f"{prefix}_text")
            for prefix in ("old", "new")
        ),
    )


def _with_old_values(
    snapshot: DataFrame, updates: DataFrame, key: Sequence[str]
) -> DataFrame:
    value_struct = F.struct(F.col("new_value").alias("value"))
    lagged = with_lag(updates, [*key, "field"], ARRIVAL_ORDER, value_struct, "_before")
    old_value = F.nvl2("_before", "_before.value", F.col("fields")[F.col("field")])
    other_columns = [
        name for name in updates.columns if name not in (*CHANGE_KEY, *key)
    ]
    joined = lookup(lagged, snapshot, key)
    return joined.select(
        *CHANGE_KEY, *key, old_value.alias("old_value"), *other_columns
    )


def _drop_noop_changes(updates: DataFrame) -> DataFrame:
    return updates.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _core_assignments(records: DataFrame) -> DataFrame:
    return (
        feed.select_records(records, "core")
        .select(
            *ARRIVAL_ORDER, *CORE_KEY, F.explode("fields").alias("field", "new_value")
        )
        .filter(F.col("field").isin(*CORE_VALUES))
    )


def _directory_assignments(records: DataFrame) -> DataFrame:
    updates = _to_entity_rows(
        feed.sector_names(records),
        feed.select_records(records, "company"),
        *ARRIVAL_ORDER,
    )
    return updates.select(
        *ARRIVAL_ORDER, *_ENTITY_KEY, F.explode("fields").alias("field", "new_value")
    )


def _to_entity_rows(
    sectors: DataFrame, companies: DataFrame, *passthrough_columns: str
) -> DataFrame:
    sectors = sectors.selectExpr("*", "'sector' AS entity", "catid AS entity_key")
    companies = companies.selectExpr(
        "*", "'company' AS entity", "stock_symbol AS entity_key"
    )
    return _pack_fields(
        sectors, [*passthrough_columns, *_ENTITY_KEY], ["name"]
    ).unionByName(
        _pack_fields(
            companies, [*passthrough_columns, *_ENTITY_KEY], ["name", "sector_catid"]
        )
    )


def _with_subject_key(core: DataFrame) -> DataFrame:
    return core.withColumn("entity", F.lit("core")).withColumnRenamed(
        "stock_symbol", "entity_key"
    )


def _to_value_struct(**values: Column) -> Column:
    (value,) = values.values()
    struct_fields = (F.lit(values.get(name)) for name in VALUE_TYPE.names)
    return F.when(value.isNotNull(), F.struct(*struct_fields).cast(VALUE_TYPE))


def _pack_fields(
    df: DataFrame, passthrough_columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    field_map = F.map_from_arrays(string_array_literal(fields), F.array(*fields))
    return df.select(*passthrough_columns, field_map.alias("fields"))
