"""Jobs that merge statements and EPS figures from every source into the wide financials table.

The jobs are incremental and can run in any order. Each statement is stored once. A statement whose
symbol matches no company stays pending, and is listed in quarantine, until
``merge_pending_statements`` finds a match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs.common import (
    load_label_dictionary,
    read_input_table,
    is_imported,
    read_known_companies,
    upsert_table,
    register_new_rows,
    quarantine,
    read_quarantined,
    release_from_quarantine,
)
from ledgerloom.jobs.statements import (
    LAST_RUN_KEY,
    read_all_documents,
    load_statement_pages,
    process_documents,
)
from ledgerloom.operators import feed, rekey, statements, wide
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.merge import SERIAL
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Snapshot, Transaction

VALIDATE_PAGES = "validate_page_documents"

_RESOLVE = "resolve_"
_LAST_MERGED_RUN = "documents/merged"
_STATEMENT_KEY = ["source", "seq", "pos", "idx"]


def transfer_statements(inputs: Inputs, transaction: Transaction) -> None:
    """Merge delivered and locally processed statements on top of the relational wide table.

    A statement whose symbol matches zero or multiple companies is quarantined and retried in the
    next run; no company is created. Previously merged statements are skipped.
    """
    table = tables.FULL_FINANCIALS
    if not transaction.has(tables.DISPLACED_FINANCIALS):
        displaced = rekey.find_displaced_rows(
            inputs[table.name], inputs["companies"], table.rule.key
        )
        transaction.replace(tables.DISPLACED_FINANCIALS, displaced)
    merge_pending_statements(inputs, transaction)
    companies = read_known_companies(inputs, transaction)
    new_statements = _get_new_delivered_statements(inputs, transaction).unionByName(
        _get_newly_validated_statements(inputs, transaction, companies)
    )
    upsert_table(
        inputs,
        transaction,
        table,
        _stage_statement_updates(inputs, transaction, new_statements, companies),
    )


def merge_delivered(inputs: Inputs, transaction: Transaction) -> None:
    """Merge the statements that were delivered already cleaned."""
    new_statements = _get_new_delivered_statements(inputs, transaction)
    _merge(
        inputs, transaction, new_statements, read_known_companies(inputs, transaction)
    )


def merge_documents(inputs: Inputs, transaction: Transaction) -> None:
    """Process the collection of raw documents, and merge its statements and EPS figures."""
    figures = read_all_documents(inputs, transaction).filter(
        F.col("period_ending").isNotNull()
    )
    process_documents(inputs, transaction)
    _upsert_eps(
        transaction,
        register_new_rows(transaction, "merged_eps", figures),
        wide.DOCUMENTS,
    )
    companies = read_known_companies(inputs, transaction)
    _merge(
        inputs,
        transaction,
        _get_newly_validated_statements(inputs, transaction, companies),
        companies,
    )


def merge_pages(
    inputs: Inputs, transaction: Transaction, only_listed: bool = False
) -> None:
    """Load the statement and EPS pages, and merge the extracted data."""
    load_statement_pages(inputs, transaction)
    companies = read_known_companies(inputs, transaction, only_listed)
    documents = register_new_rows(
        transaction, "merged_pages", transaction.read(tables.PAGE_DOCUMENTS)
    )
    # An untyped page's type is inferred from its position, so a new page can change the types of
    # earlier ones.
    affected_symbols = (
        documents.filter(statements.is_untyped()).select("stock_symbol").distinct()
    )
    affected_documents = None
    if (
        transaction.start.has(tables.make_ledger_table("merged_pages"))
        and not affected_symbols.isEmpty()
    ):
        untyped = transaction.read(tables.PAGE_DOCUMENTS).filter(
            statements.is_untyped()
        )
        affected_documents = untyped.join(affected_symbols, "stock_symbol")
        release_from_quarantine(
            transaction,
            read_quarantined(transaction, VALIDATE_PAGES).join(
                affected_documents, "seq", "semi"
            ),
        )
        documents = documents.filter(~statements.is_untyped()).unionByName(
            affected_documents
        )

    dictionary = load_label_dictionary(inputs, transaction)
    validated = transaction.share(statements.validate_statements(documents, dictionary))
    quarantine(transaction, statements.statement_rejects(validated, VALIDATE_PAGES))
    page_statements = transaction.share(
        wide.tag_source(statements.to_statements(validated), wide.PAGES)
    )
    if affected_documents is not None:
        _replace_document_statements(
            inputs,
            transaction,
            wide.PAGES,
            affected_documents.select("seq"),
            page_statements,
            companies,
        )
    _merge(inputs, transaction, page_statements, companies)
    figures = register_new_rows(
        transaction, "merged_page_eps", transaction.read(tables.PAGE_EPS)
    )
    _upsert_eps(transaction, figures, wide.PAGES)


def merge_feed_records(
    inputs: Inputs, transaction: Transaction, records: DataFrame
) -> None:
    """Merge the feed's statements and EPS figures. A statement without a type is rejected."""
    documents = register_new_rows(
        transaction, "merged_feed", feed.select_records(records, "statement"), "pos"
    )
    validated = statements.validate_documents(
        documents.withColumn("role", F.lit("statement")),
        load_label_dictionary(inputs, transaction),
    )
    validated = transaction.share(validated)
    quarantine(
        transaction, statements.statement_rejects(validated, "validate_feed_statements")
    )
    feed_statements = transaction.share(
        wide.tag_source(statements.to_statements(validated), wide.FEED)
    )
    _merge(
        inputs, transaction, feed_statements, read_known_companies(inputs, transaction)
    )
    _upsert_eps(transaction, feed.select_records(records, "eps"), wide.FEED)


def merge_pending_statements(
    inputs: Inputs, transaction: Transaction, only_listed: bool = False
) -> None:
    """Merge and release statements quarantined by earlier runs that now match a company."""
    if not transaction.start.has(tables.SOURCED_STATEMENTS):
        return
    companies = read_known_companies(inputs, transaction, only_listed).select(
        "stock_symbol"
    )
    resolved = wide.resolve_companies(
        _read_pending_statements(transaction.start), companies
    )
    matched = transaction.keep(resolved.filter(F.col("status") == "ok"))
    if matched.isEmpty():
        return
    released = transaction.keep(_read_stored_statements(transaction, matched))
    updates = wide.to_wide_updates(released, load_label_dictionary(inputs, transaction))
    transaction.upsert(tables.FULL_FINANCIALS, updates)
    release_from_quarantine(transaction, matched)


def merge_repaired_statements(
    inputs: Inputs, transaction: Transaction, repaired: DataFrame
) -> None:
    """Merge repaired versions of rejected or pending statements, replacing any pending versions."""
    keys = repaired.select(_STATEMENT_KEY)
    release_from_quarantine(
        transaction, keys.withColumn("stage", F.concat(F.lit(_RESOLVE), "source"))
    )
    # Rejected statements were never stored, so their partitions do not need rewriting.
    pending = lookup(
        transaction.read(tables.SOURCED_STATEMENTS), keys, _STATEMENT_KEY, "left_semi"
    )
    transaction.rewrite(
        tables.SOURCED_STATEMENTS,
        pending,
        lambda rows: lookup(rows, keys, _STATEMENT_KEY, "anti"),
    )
    _merge(inputs, transaction, repaired, read_known_companies(inputs, transaction))


def build_page_financials(inputs: Inputs, transaction: Transaction) -> None:
    """Merge new pages and pending statements for listed companies.

    Companies known only from a price download are excluded, so the result does not depend on
    whether prices were loaded first.
    """
    merge_pending_statements(inputs, transaction, only_listed=True)
    merge_pages(inputs, transaction, only_listed=True)


def waiting_statements(snapshot: Snapshot) -> DataFrame:
    """Return the stored statements that are pending until their symbol matches a single company."""
    return _read_stored_statements(snapshot, _read_pending_statements(snapshot))


def get_merged_and_pending(inputs: Inputs, snapshot: Snapshot) -> DataFrame:
    """Return the wide rows plus an empty row for each pending period, with ``n_statements``.

    The ``status`` is ``known`` if the company is in the input table, ``discovered`` if it was only
    added by a load, or ``waiting`` if the period is pending.
    """
    key = tables.FULL_FINANCIALS.rule.key

    def count_statements(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(F.count("*").alias("n_statements"))

    known_symbols = (
        inputs["companies"]
        .select("stock_symbol", F.lit("known").alias("status"))
        .distinct()
    )
    counts = count_statements(snapshot.read(tables.SOURCED_STATEMENTS))
    merged = (
        lookup(snapshot.read(tables.FULL_FINANCIALS), counts, key)
        .join(known_symbols, "stock_symbol", "left")
        .fillna({"status": "discovered", "n_statements": 0})
    )
    pending = count_statements(waiting_statements(snapshot))
    pending = pending.select(*key, F.lit("waiting").alias("status"), "n_statements")
    return pending.unionByName(merged, allowMissingColumns=True)


def _read_pending_statements(snapshot: Snapshot) -> DataFrame:
    unresolved = read_quarantined(snapshot, F.col("stage").startswith(_RESOLVE))
    return unresolved.dropna(subset="stock_symbol")


def _read_stored_statements(snapshot: Snapshot, quarantined: DataFrame) -> DataFrame:
    keys = quarantined.withColumn("source", F.replace("stage", F.lit(_RESOLVE))).select(
        _STATEMENT_KEY
    )
    return lookup(
        snapshot.read(tables.SOURCED_STATEMENTS), keys, _STATEMENT_KEY, "left_semi"
    )


def _get_new_delivered_statements(
    inputs: Inputs, transaction: Transaction
) -> DataFrame:
    new_statements = register_new_rows(
        transaction, "merged_delivered", inputs["period_statements"], "idx"
    )
    return wide.tag_source(
        transaction.share(new_statements.dropDuplicates(["seq", "idx"])), wide.DELIVERED
    )


def _get_newly_validated_statements(
    inputs: Inputs, transaction: Transaction, companies: DataFrame
) -> DataFrame:
    """Return statements of documents validated since the last merge, retracting older versions."""
    rows = wide.tag_source(transaction.read(tables.STATEMENTS), wide.DOCUMENTS)
    last_merged_run, last_run = (
        transaction.progress.get(key, 0) for key in (_LAST_MERGED_RUN, LAST_RUN_KEY)
    )
    if last_merged_run == last_run:
        return rows.limit(0)
    transaction.progress[_LAST_MERGED_RUN] = last_run
    if not transaction.start.has(tables.SOURCED_STATEMENTS) and not last_merged_run:
        return rows
    validated_seqs = (
        transaction.read(tables.VERDICTS)
        .filter(F.col("run") > last_merged_run)
        .select("seq")
    )
    rows = rows.join(validated_seqs, "seq", "left_semi")
    _replace_document_statements(
        inputs, transaction, wide.DOCUMENTS, validated_seqs, rows, companies
    )
    return rows


def _merge(
    inputs: Inputs, transaction: Transaction, rows: DataFrame, companies: DataFrame
) -> None:
    transaction.upsert(
        tables.FULL_FINANCIALS,
        _stage_statement_updates(inputs, transaction, rows, companies),
    )


def _stage_statement_updates(
    inputs: Inputs, transaction: Transaction, rows: DataFrame, companies: DataFrame
) -> DataFrame:
    """Store new statements, quarantine unmatched ones, and return the rest as wide updates."""
    transaction.append(tables.SOURCED_STATEMENTS, rows)
    resolved = wide.resolve_companies(rows, companies.select("stock_symbol"))
    accepted, rejects = wide.split_resolved(
        resolved, F.concat(F.lit(_RESOLVE), "source")
    )
    quarantine(transaction, rejects)
    return wide.to_wide_updates(accepted, load_label_dictionary(inputs, transaction))


def _upsert_eps(transaction: Transaction, figures: DataFrame, source: str) -> None:
    transaction.upsert(
        tables.QUARTERLY_EPS, wide.eps_updates(wide.tag_source(figures, source))
    )


def _replace_document_statements(
    inputs: Inputs,
    transaction: Transaction,
    source: str,
    seqs: DataFrame,
    replacements: DataFrame,
    companies: DataFrame,
) -> None:
    """Delete the documents' stored statements and recompute the affected periods, preserving ids.

    The documents' new statements, ``replacements``, are used in the recomputation but are not
    stored here.
    """
    documents_to_replace = seqs.withColumn("source", F.lit(source))
    document_key = ["source", "seq"]
    stored_statements = transaction.read(tables.SOURCED_STATEMENTS)
    stale_statements = transaction.keep(
        stored_statements.drop("amounts").join(documents_to_replace, document_key)
    )
    if stale_statements.isEmpty():
        return
    release_from_quarantine(
        transaction, read_quarantined(transaction, _RESOLVE + source).join(seqs, "seq")
    )
    transaction.rewrite(
        tables.SOURCED_STATEMENTS,
        stale_statements,
        lambda rows: rows.join(documents_to_replace, document_key, "anti"),
    )

    table = tables.FULL_FINANCIALS
    key = tables.FULL_FINANCIALS.rule.key
    periods = stale_statements.select(*key).distinct()

    def filter_by_periods(rows: DataFrame, how: str = "left_semi") -> DataFrame:
        return lookup(rows, periods, key, how)

    base_rows = transaction.start.read(table, with_lineage=True).limit(0)
    if is_imported(table, transaction):
        base_rows = base_rows.unionByName(
            filter_by_periods(read_input_table(table, inputs)), allowMissingColumns=True
        )
    current_statements = filter_by_periods(
        transaction.read(tables.SOURCED_STATEMENTS).unionByName(replacements)
    )
    resolved = wide.resolve_companies(
        current_statements, companies.select("stock_symbol")
    )
    accepted, _ = wide.split_resolved(resolved, _RESOLVE)
    updates = wide.to_wide_updates(accepted, load_label_dictionary(inputs, transaction))
    recomputed = table.rule.apply(base_rows, updates)

    def replace_periods(rows: DataFrame) -> DataFrame:
        with_existing_ids = lookup(
            recomputed.drop(SERIAL), rows.select(*key, SERIAL), key
        )
        return filter_by_periods(rows, "left_anti").unionByName(with_existing_ids)

    transaction.rewrite(table, periods, replace_periods)
