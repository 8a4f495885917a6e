"""Expected warehouse state after the loads, computed record by record with DuckDB and dicts."""

from collections.abc import Collection, Iterable

from ledgerloom.plans import common_sql, feed_sql, statements_sql
from ledgerloom.plans.warehouse_sql import IMPORT_DIRECTORY_TABLES
from ledgerloom.schemas import AMOUNT_COLUMNS
from tests import plain_pages as plain
from tests.builders import make_arrow_table
from tests.comparison import connect

WIDE_FIELDS = ("quarter", *AMOUNT_COLUMNS)
QUARTERS = {"1st": 1, "2nd": 2, "3rd": 3, "4th": 4}


def query(data_dir: str, sql: str, **table_overrides) -> list[dict]:
    return connect(data_dir, **table_overrides).sql(sql).to_arrow_table().to_pylist()


def directory(data_dir: str) -> tuple[dict, set, dict]:
    """Return sector names, (child, parent) edges, and (sector, name, industry) per company."""
    stored = connect(data_dir).sql(IMPORT_DIRECTORY_TABLES).fetchall()
    sectors = {row[1]: row[3] for row in stored if row[0] == "sector"}
    edges = {row[1:3] for row in stored if row[0] == "edge"}
    companies = {row[1]: row[2:] for row in stored if row[0] == "company"}
    for _, _, parent, catid, _ in plain.sector_links(data_dir):
        if catid is not None:
            edges.add((catid, parent))
            sectors = {parent: None, catid: None} | sectors
    for _, _, symbol, name, catid in plain.companies(data_dir):
        if symbol is not None:
            companies[symbol] = (catid, name, companies.get(symbol, [None])[-1])
            sectors.setdefault(catid)
    sectors |= {catid: name for _, catid, name in plain.sector_names(data_dir)}
    sectors.pop(None, None)
    return sectors, edges, companies


def process_raw_documents(
    data_dir: str, documents: Iterable[dict] | None = None
) -> list[dict]:
    """Return the valid statements in ``documents``, defaulting to the ``raw_statements`` table."""
    table_overrides = (
        {}
        if documents is None
        else {"raw_statements": make_arrow_table("raw_statements", [*documents])}
    )
    sql = f"""
        SELECT seq, idx, stock_symbol, duration, doc_type,
               max(date_value) FILTER (label = 'Period Ending:') AS period_ending,
               max(date_value) FILTER (label = 'Quarter Ending:') AS quarter_ending,
               max(token) FILTER (label = 'Quarter:') AS quarter_label,
               map_from_entries(list((display_name, amount))) AS amounts
        FROM ({statements_sql.CLEAN_CELLS}) JOIN label_dictionary USING (label)
        JOIN ({statements_sql.CLASSIFY_BY_POSITION}) USING (seq)
        SEMI JOIN (FROM ({statements_sql.VALIDATE_STATEMENTS}) WHERE status = 'ok') USING (seq)
        GROUP BY ALL
    """
    return query(data_dir, sql, **table_overrides)


def feed_statements(data_dir: str) -> list[dict]:
    """Process the feed documents that have a ``doc_type``, renumbered in arrival order."""
    sql = f"FROM {feed_sql.routed_records('statement')} WHERE doc_type IS NOT NULL ORDER BY seq, pos"
    return process_raw_documents(
        data_dir, (row | {"seq": n} for n, row in enumerate(query(data_dir, sql)))
    )


def imported_wide_rows(data_dir: str) -> dict[tuple, dict]:
    sql = f"FROM {common_sql.history_by_symbol('full_financials', 'period_ending, quarter_ending')}"
    return {_get_period_key(row): row for row in query(data_dir, sql)}


def merge_into_wide_rows(
    data_dir: str,
    wide_rows: dict[tuple, dict],
    sources: list[list[dict]],
    symbols: Collection[str],
) -> dict[tuple, dict]:
    """Upsert statements for ``symbols`` into ``wide_rows`` in ascending order of precedence."""
    label_entries = query(data_dir, "FROM label_dictionary")
    columns = {entry["display_name"]: entry["column_name"] for entry in label_entries}
    ranked = [row | {"rank": rank} for rank, rows in enumerate(sources) for row in rows]
    sort_keys = ("duration", "doc_type", "rank", "seq", "idx")
    for statement in sorted(ranked, key=lambda row: [row[name] for name in sort_keys]):
        if statement["stock_symbol"] in symbols:
            row = wide_rows.setdefault(
                _get_period_key(statement), dict.fromkeys(WIDE_FIELDS)
            )
            for name, amount in statement["amounts"]:
                if columns.get(name) in AMOUNT_COLUMNS:
                    row[columns[name]] = amount
            if statement["quarter_label"] is not None:
                row["quarter"] = QUARTERS.get(statement["quarter_label"])
    return wide_rows


def build_wide_rows_from_pages(
    data_dir: str, symbols: Collection[str]
) -> dict[tuple, dict]:
    """Build wide rows using the landed pages as the only source."""
    return merge_into_wide_rows(
        data_dir,
        {},
        [process_raw_documents(data_dir, plain.documents(data_dir))],
        symbols,
    )


def page_eps(data_dir: str) -> dict[tuple, float]:
    return {(record[3], record[5]): record[6] for record in plain.eps_records(data_dir)}


def _get_period_key(row: dict) -> tuple:
    return row["stock_symbol"], row["period_ending"], row["quarter_ending"]
