"""Warehouse table definitions: schemas, keys, partitioning and upsert merge strategies."""

from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from ledgerloom.functions.ratios import DERIVED_COLUMNS, RANKER_STATS
from ledgerloom.operators import changes, directory, feed, prices, refetch, wide
from ledgerloom.operators.merge import ARRIVAL_ORDER, AggregateByKey, LatestRow
from ledgerloom.operators.quarantine import REJECT_SCHEMA
from ledgerloom.schemas import (
    BIGINT,
    BOOLEAN,
    CORE_TYPES,
    DATE,
    DOCUMENT_TYPES,
    DOUBLE,
    EPS_TYPES,
    INPUT_SCHEMAS,
    INT,
    LABEL_RULE_SCHEMA,
    PRICE_TYPES,
    STRING,
    TIMESTAMP,
    WIDE_TYPES,
    make_schema,
)
from ledgerloom.sources.warehouse import Table

_DERIVED_TYPES = dict.fromkeys(DERIVED_COLUMNS, DOUBLE)
_FEED_VERSION_SCHEMA = make_schema(seq=BIGINT, pos=INT)
_STATEMENT_VERSION_SCHEMA = make_schema(
    duration=INT, doc_type=INT, source_rank=INT, seq=BIGINT, pos=INT, idx=INT
)

_SEQ_RANGE_PARTITIONS = {"seq_range": "pmod(seq div 1048576, 4096)"}
_STATEMENT_PARTITIONS = {
    "duration": "duration",
    "doc_type": "doc_type",
    **_SEQ_RANGE_PARTITIONS,
}
_WIDE_DATE = "coalesce(quarter_ending, period_ending)"


def _partition_by_symbol(buckets_per_partition: int = 16) -> dict[str, str]:
    """Partition by symbol hash bucket. Tables smaller than daily prices group several buckets."""
    return {
        "bucket": f"pmod(hash(stock_symbol), {{buckets}}) div {buckets_per_partition}"
    }


def _partition_by_period(date_expr: str) -> dict[str, str]:
    """Partition by year, or by decade before 2010, where rows are few and rarely updated alone."""
    return {
        "period": f"IF(year({date_expr}) < 2010, year({date_expr}) div 10 * 10, year({date_expr}))"
    }


def _extend_schema(schema: StructType, **columns) -> StructType:
    return StructType([*schema, *make_schema(**columns)])


def _make_source_lineage_schema(value_types: dict, **extra_columns) -> StructType:
    """Build the lineage schema for a table merged with ``LatestAcrossSources``."""
    arrival_types = {"seq": BIGINT, "pos": INT, "fetched_at": TIMESTAMP}
    other_source_schema = make_schema(**arrival_types, **value_types)
    return make_schema(
        source=STRING,
        **arrival_types,
        rival=other_source_schema,
        **extra_columns,
        serial=BIGINT,
    )


def _make_field_lineage_schema(
    version_schema: StructType, **extra_columns
) -> StructType:
    """Build the lineage schema for a table merged with ``LatestFields``."""
    setters_type = ArrayType(make_schema(stamp=version_schema, low=BIGINT, high=BIGINT))
    return make_schema(
        **extra_columns,
        serial=BIGINT,
        setters=setters_type,
        stamps=MapType(INT, version_schema),
    )


def _make_published_table(name: str, **extra_columns) -> Table:
    """Define the published version of an input table. All such tables share the same bucketing."""
    schema = _extend_schema(INPUT_SCHEMAS[name], **extra_columns)
    return Table(f"published_{name}", schema, bucketed_by="company_id")


def _make_document_table(name: str) -> Table:
    return Table(
        name, INPUT_SCHEMAS["raw_statements"], partitions=_SEQ_RANGE_PARTITIONS
    )


def make_ledger_table(name: str) -> Table:
    """Define a table tracking processed input rows, with a bitmap per ``seq`` and 64-position block."""
    merge_strategy = AggregateByKey(("seq", "block"), {"bits": "bit_or"})
    schema = make_schema(seq=BIGINT, block=INT, bits=BIGINT)
    return Table(
        f"seen_{name}", schema, merge_strategy, partitions=_SEQ_RANGE_PARTITIONS
    )


# Rejected records from all jobs, deduplicated on all columns.
QUARANTINE = Table(
    "quarantine",
    REJECT_SCHEMA,
    LatestRow(tuple(REJECT_SCHEMA.names), order=()),
    partitions={"stage": "stage", **_SEQ_RANGE_PARTITIONS},
)

# Directory and history tables, keyed by natural keys.
SECTORS = Table(
    "sectors",
    make_schema(catid=STRING, name=STRING),
    directory.MERGE_SECTORS,
    lineage=_make_source_lineage_schema({"name": STRING}, sector_id=BIGINT),
    id_column="sector_id",
)
SECTOR_EDGES = Table(
    "sector_edges",
    make_schema(parent_catid=STRING, child_catid=STRING),
    directory.MERGE_EDGES,
    lineage=make_schema(edge_id=BIGINT, serial=BIGINT),
    id_column="edge_id",
)
# is_listed is false for companies that have only ever appeared in price downloads.
COMPANIES = Table(
    "companies",
    make_schema(
        stock_symbol=STRING, name=STRING, sector_catid=STRING, industry_catid=STRING
    ),
    directory.MERGE_COMPANIES,
    lineage=_make_source_lineage_schema(
        {"name": STRING, "sector_catid": STRING}, is_listed=BOOLEAN, company_id=BIGINT
    ),
    partitions=_partition_by_symbol(),
    id_column="company_id",
)
DIRECTORY = (SECTORS, SECTOR_EDGES, COMPANIES)

CORE_FINANCIALS = Table(
    "core_financials",
    make_schema(stock_symbol=STRING, period_ending=DATE, duration=INT, **CORE_TYPES),
    feed.MERGE_CORE,
    lineage=_make_field_lineage_schema(_FEED_VERSION_SCHEMA, row_id=BIGINT),
    partitions={**_partition_by_period("period_ending"), **_partition_by_symbol(4)},
    id_column="row_id",
)
FULL_FINANCIALS = Table(
    "full_financials",
    make_schema(stock_symbol=STRING, **WIDE_TYPES),
    wide.MERGE_BY_SYMBOL,
    lineage=_make_field_lineage_schema(
        _STATEMENT_VERSION_SCHEMA, row_id=BIGINT, company_id=BIGINT
    ),
    partitions={**_partition_by_period(_WIDE_DATE), **_partition_by_symbol()},
    id_column="row_id",
)
DAILY_PRICES = Table(
    "daily_prices",
    make_schema(stock_symbol=STRING, date=DATE, **PRICE_TYPES),
    prices.MERGE_PRICES,
    lineage=_make_source_lineage_schema(PRICE_TYPES, row_id=BIGINT),
    partitions={**_partition_by_period("date"), **_partition_by_symbol(1)},
    id_column="row_id",
)
HISTORY_TABLES = (CORE_FINANCIALS, FULL_FINANCIALS, DAILY_PRICES)

# Relational wide rows that cannot be keyed by symbol. Statements never update them.
DISPLACED_FINANCIALS = Table("displaced_financials", INPUT_SCHEMAS["full_financials"])

# Inputs to the wide table: statements from all sources and the latest EPS per quarter.
SOURCED_STATEMENTS = Table(
    "sourced_statements",
    _extend_schema(INPUT_SCHEMAS["period_statements"], source=STRING, pos=INT),
    partitions={"source": "source", **_STATEMENT_PARTITIONS},
)
RECOVERED_STATEMENTS = Table(
    "recovered_statements", _extend_schema(SOURCED_STATEMENTS.schema, repair=STRING)
)
QUARTERLY_EPS = Table(
    "quarterly_eps",
    make_schema(stock_symbol=STRING, quarter_ending=DATE, eps=DOUBLE),
    LatestRow(wide.EPS_KEY, wide.SOURCE_ORDER),
    lineage=make_schema(source_rank=INT, seq=BIGINT, pos=INT, idx=INT),
    partitions={**_partition_by_period("quarter_ending"), **_partition_by_symbol()},
)

# Directory and history tables in the relational layout, with surrogate keys.
PUBLISHED_SECTORS = Table("published_sectors", INPUT_SCHEMAS["sectors"])
PUBLISHED_SECTOR_EDGES = Table("published_sector_edges", INPUT_SCHEMAS["sector_edges"])
PUBLISHED_COMPANIES = _make_published_table("companies")
PUBLISHED_CORE_FINANCIALS = _make_published_table("core_financials")
PUBLISHED_FULL_FINANCIALS = _make_published_table(
    "full_financials", eps=DOUBLE, **_DERIVED_TYPES
)
PUBLISHED_DAILY_PRICES = _make_published_table("daily_prices")
PUBLISHED = {
    SECTORS: PUBLISHED_SECTORS,
    SECTOR_EDGES: PUBLISHED_SECTOR_EDGES,
    COMPANIES: PUBLISHED_COMPANIES,
    CORE_FINANCIALS: PUBLISHED_CORE_FINANCIALS,
    FULL_FINANCIALS: PUBLISHED_FULL_FINANCIALS,
    DAILY_PRICES: PUBLISHED_DAILY_PRICES,
}

# Outputs of raw document processing.
STOCK_SYMBOLS = Table("stock_symbols", make_schema(stock_symbol=STRING))
STATEMENTS = Table(
    "statements", INPUT_SCHEMAS["period_statements"], partitions=_STATEMENT_PARTITIONS
)
EPS_DOCUMENTS = _make_document_table("eps_documents")
# The latest validation run for each document, with a checksum of the label dictionary it used.
VERDICTS = Table(
    "verdicts",
    make_schema(
        seq=BIGINT,
        stock_symbol=STRING,
        run=INT,
        status=STRING,
        duration=INT,
        doc_type=INT,
    ),
    LatestRow(("seq",), order=("run",)),
    lineage=make_schema(dictionary=BIGINT),
    partitions=_SEQ_RANGE_PARTITIONS,
)
# Documents whose type was inferred from position. Retained because late arrivals can shift them.
UNTYPED_DOCUMENTS = _make_document_table("untyped_documents")
RECOVERED_DOCUMENTS = Table(
    "recovered_documents",
    make_schema(seq=BIGINT, stock_symbol=STRING),
    partitions=_SEQ_RANGE_PARTITIONS,
)
LABEL_DICTIONARY = Table(
    "label_dictionary",
    _extend_schema(INPUT_SCHEMAS["label_dictionary"], is_alias=BOOLEAN),
)
LABEL_RULES = Table("label_rules", LABEL_RULE_SCHEMA)

# Outputs of document dump ingestion.
DUMPED_DOCUMENTS = _make_document_table("dumped_documents")
DUMP_FILES = Table(
    "dump_files", make_schema(file=STRING, n_lines=BIGINT, n_bad_lines=BIGINT)
)
UNKNOWN_FIELDS = Table(
    "unknown_fields",
    make_schema(field=STRING, n_documents=BIGINT, first_seq=BIGINT),
    AggregateByKey(("field",), {"n_documents": "sum", "first_seq": "min"}),
)

# Outputs of page archive processing.
LATEST_PAGES = Table("latest_pages", INPUT_SCHEMAS["landed_pages"])
PAGE_DOCUMENTS = Table(
    "page_documents",
    make_schema(seq=BIGINT, **DOCUMENT_TYPES),
    partitions=_SEQ_RANGE_PARTITIONS,
)
PAGE_EPS = Table(
    "page_eps",
    make_schema(seq=BIGINT, pos=INT, idx=INT, **EPS_TYPES),
    partitions=_SEQ_RANGE_PARTITIONS,
)

# Statements reshaped into other layouts.
WIDENED_STATEMENTS = Table(
    "widened_statements",
    make_schema(
        seq=BIGINT,
        idx=INT,
        stock_symbol=STRING,
        duration=INT,
        doc_type=INT,
        **WIDE_TYPES,
    ),
)
COMPLETED_FINANCIALS = Table(
    "completed_financials",
    make_schema(
        company_id=BIGINT,
        period_ending=DATE,
        duration=INT,
        n_filled=INT,
        **CORE_TYPES,
        **_DERIVED_TYPES,
    ),
)
VERTICAL_FINANCIALS = Table(
    "vertical_financials",
    make_schema(
        company_id=BIGINT,
        period_ending=DATE,
        quarter_ending=DATE,
        column_name=STRING,
        display_name=STRING,
        amount=DOUBLE,
    ),
)

# One table per feed record kind, deduplicated on (seq, pos).
FEED_RECORDS = {
    kind: Table(
        f"feed_{kind}",
        StructType(
            [
                *make_schema(seq=BIGINT, pos=INT),
                *INPUT_SCHEMAS["feed_records"][kind].dataType,
            ]
        ),
        LatestRow(ARRIVAL_ORDER, order=()),
        partitions=_SEQ_RANGE_PARTITIONS,
    )
    for kind in feed.KEY_FIELDS
}

# The streaming change log and the state tables used to correct it.
_ENTITY_KEY_TYPES = {
    "entity": STRING,
    "entity_key": STRING,
    "period_ending": DATE,
    "duration": INT,
}
_CHANGE_ENTRY_TYPES = {"seq": BIGINT, "pos": INT, "field": STRING, **_ENTITY_KEY_TYPES}
_ENTITY_PARTITIONS = {"bucket": "pmod(hash(entity_key), {buckets}) div 4"}
STARTING_VALUES = Table(
    "starting_values",
    make_schema(**_ENTITY_KEY_TYPES, fields=MapType(STRING, changes.VALUE_TYPE)),
    partitions=_ENTITY_PARTITIONS,
)
ASSIGNMENTS = Table(
    "assignments",
    make_schema(**_CHANGE_ENTRY_TYPES, new_value=changes.VALUE_TYPE),
    partitions=_ENTITY_PARTITIONS,
)
CHANGE_LOG = Table(
    "change_log",
    make_schema(
        **_CHANGE_ENTRY_TYPES,
        old_value=DOUBLE,
        new_value=DOUBLE,
        old_text=STRING,
        new_text=STRING,
    ),
    LatestRow(changes.CHANGE_KEY, order=()),
    partitions=_SEQ_RANGE_PARTITIONS,
)

# Reporting tables and outputs for the downloader.
TRANSFER_AUDIT = Table(
    "transfer_audit",
    make_schema(
        company_id=BIGINT,
        period_ending=DATE,
        quarter_ending=DATE,
        stock_symbol=STRING,
        name=STRING,
        is_new=BOOLEAN,
        **dict.fromkeys(("n_filled", "n_erased", "n_restated"), INT),
        **dict.fromkeys(("n_violations", "n_broken", "n_mended"), INT),
    ),
)
RUN_LOG = Table(
    "run_log",
    make_schema(
        run=INT,
        target=STRING,
        n_rows=BIGINT,
        n_added=BIGINT,
        n_changed=BIGINT,
        abs_total=DOUBLE,
    ),
)
COMPANY_SUMMARIES = Table(
    "company_summaries",
    make_schema(
        stock_symbol=STRING,
        name=STRING,
        sector_name=STRING,
        period_ending=DATE,
        **{f"{stat}_rank": BIGINT for stat in RANKER_STATS},
        price_date=DATE,
        close=DOUBLE,
        mean_200=DOUBLE,
        drawdown=DOUBLE,
    ),
)
FETCH_LIST = Table(
    "fetch_list",
    make_schema(
        url=STRING,
        kind=STRING,
        stock_symbol=STRING,
        duration=INT,
        doc_type=INT,
        page=INT,
    ),
)
FETCH_LOG = Table(
    "fetch_log",
    _extend_schema(
        FETCH_LIST.schema,
        source=STRING,
        seq=BIGINT,
        fetched_at=TIMESTAMP,
        version=BinaryType(),
    ),
    refetch.MERGE_FETCHES,
    partitions={"source": "source", **_SEQ_RANGE_PARTITIONS},
)
FETCH_RATES = Table(
    "fetch_rates",
    _extend_schema(
        FETCH_LIST.schema,
        source=STRING,
        host=STRING,
        n_refetches=BIGINT,
        n_changes=BIGINT,
        **dict.fromkeys(("changes_per_day", "fetches_per_day", "freshness"), DOUBLE),
    ),
)
REFETCH_SCHEDULE = Table(
    "refetch_schedule",
    _extend_schema(
        FETCH_LIST.schema,
        source=STRING,
        host=STRING,
        n_changes=BIGINT,
        last_fetched=TIMESTAMP,
        gain=DOUBLE,
        start_second=BIGINT,
    ),
)

# Streaming aggregates.
FEED_ACTIVITY = Table(
    "feed_activity",
    make_schema(hour_start=TIMESTAMP, route=STRING, n_records=BIGINT, last_seq=BIGINT),
    AggregateByKey(("hour_start", "route"), {"n_records": "sum", "last_seq": "max"}),
)


def _make_aggregate_table(name: str, key: dict, measures: dict) -> Table:
    """Define a streaming aggregation sink that keeps the row from the latest batch for each key."""
    merge_strategy = LatestRow(tuple(key), order=("batch_id",))
    return Table(
        name,
        make_schema(**key, **measures),
        merge_strategy,
        make_schema(batch_id=BIGINT),
        _partition_by_symbol(),
    )


LATEST_EPS = _make_aggregate_table(
    "latest_eps",
    key={"stock_symbol": STRING, "period_ending": DATE},
    measures={"eps": DOUBLE, "seq": BIGINT, "n_records": BIGINT},
)
STATEMENT_COMPLETENESS = _make_aggregate_table(
    "statement_completeness",
    key={"stock_symbol": STRING},
    measures={"n_documents": BIGINT, "n_slots": INT, "complete_seq": BIGINT},
)
LATEST_QUOTES = _make_aggregate_table(
    "latest_quotes",
    key={"stock_symbol": STRING},
    measures={"date": DATE, "close": DOUBLE, "period_ending": DATE, "eps": DOUBLE},
)
