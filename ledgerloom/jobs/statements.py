"""Jobs that load statement pages into raw documents, and raw documents into statement sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import tables
from ledgerloom.jobs.common import (
    load_label_dictionary,
    register_new_rows,
    quarantine,
    read_quarantined,
    release_from_quarantine,
)
from ledgerloom.operators import labels, pages, statements
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.labels import LabelDictionary
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.warehouse import Snapshot, Transaction

VALIDATE_DOCUMENTS = "validate_raw_statements"
LAST_RUN_KEY = "documents/run"

_FILINGS = "filings"


def load_statement_pages(inputs: Inputs, transaction: Transaction) -> None:
    """Append one raw document per statement page, and the figures from EPS pages, to their tables.

    Previously loaded pages are skipped, even if they produced no rows.
    """
    landed_df = inputs["landed_pages"].filter(F.col("kind").isin(*pages.FILING_KINDS))
    filings_df = transaction.share(
        pages.scrape_filings(register_new_rows(transaction, _FILINGS, landed_df))
    )
    transaction.append(tables.PAGE_DOCUMENTS, pages.extract_raw_statements(filings_df))
    transaction.append(tables.PAGE_EPS, pages.extract_eps(filings_df))
    quarantine(transaction, pages.eps_rejects(filings_df))


def load_eps_figures(inputs: Inputs, transaction: Transaction) -> DataFrame:
    """Return the figures from the input's EPS pages, parsing only pages not yet loaded."""
    landed_df = inputs["landed_pages"].filter(F.col("kind") == "eps")
    requests_df = landed_df.select("seq", "page")
    loaded_df = transaction.read(tables.make_ledger_table(_FILINGS))
    stored_df = transaction.read(tables.PAGE_EPS).join(requests_df.distinct(), "seq")
    new_seqs_df = transaction.keep(
        requests_df.select("seq").join(loaded_df, "seq", "left_anti")
    )
    if new_seqs_df.isEmpty():
        return stored_df
    filings_df = pages.scrape_filings(
        lookup(landed_df, new_seqs_df, ["seq"], "left_semi")
    )
    return stored_df.unionByName(pages.extract_eps(filings_df))


def read_all_documents(inputs: Inputs, snapshot: Snapshot) -> DataFrame:
    """Union the input's raw documents with stored documents whose ``seq`` is not in the input."""
    raw_df = inputs["raw_statements"]
    for table in filter(
        snapshot.has, (tables.DUMPED_DOCUMENTS, tables.UNTYPED_DOCUMENTS)
    ):
        stored_only_df = (
            snapshot.read(table).dropna(subset="seq").join(raw_df, "seq", "left_anti")
        )
        raw_df = raw_df.unionByName(stored_only_df.dropDuplicates(["seq"]))
    return raw_df


def process_documents(
    inputs: Inputs, transaction: Transaction, condition: Column | str = "true"
) -> None:
    """Route the raw documents that match ``condition`` to statements, EPS or quarantine.

    Positions are computed over the whole collection, so filtering never changes a document's type.
    A document is reprocessed only if its validation result may be stale: a late-arriving document
    has shifted its position, or it was rejected under a different dictionary.
    """
    raw_df = read_all_documents(inputs, transaction)
    dictionary = load_label_dictionary(inputs, transaction)
    pending_df = selected_df = statements.with_roles(raw_df.filter(condition), raw_df)
    if transaction.has(tables.VERDICTS):
        pending_seqs_df = transaction.keep(
            statements.find_pending_documents(
                selected_df, transaction.read(tables.VERDICTS, True), dictionary
            )
        )
        min_seq, max_seq = pending_seqs_df.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            _start_run(transaction)
            return
        pending_df = selected_df.filter(F.col("seq").between(min_seq, max_seq)).join(
            pending_seqs_df, "seq", "left_semi"
        )
        reclassified_df = pending_seqs_df.filter(F.col("status") == "ok")
        transaction.rewrite(
            tables.STATEMENTS,
            reclassified_df,
            lambda stored_df: stored_df.join(reclassified_df, "seq", "left_anti"),
        )

    validated_df = _validate_documents(transaction, pending_df, dictionary)
    transaction.append(tables.STATEMENTS, statements.to_statements(validated_df))
    transaction.append(
        tables.EPS_DOCUMENTS, statements.eps_documents(raw_df, validated_df)
    )
    untyped_df = transaction.read(tables.UNTYPED_DOCUMENTS)
    reclassifiable_df = statements.reclassifiable_documents(raw_df, validated_df).join(
        untyped_df, "seq", "left_anti"
    )
    transaction.append(tables.UNTYPED_DOCUMENTS, reclassifiable_df)


def write_statements(
    inputs: Inputs, transaction: Transaction, rebuild: bool = False
) -> None:
    """Process all documents, including stored ones, and append to or ``rebuild`` the seven sets."""
    raw_df = read_all_documents(inputs, transaction)
    dictionary = load_label_dictionary(inputs, transaction)
    if rebuild:
        transaction.replace(tables.VERDICTS, transaction.read(tables.VERDICTS).limit(0))
    validated_df = _validate_documents(
        transaction, statements.with_roles(raw_df), dictionary
    )
    write = transaction.replace if rebuild else transaction.append
    write(tables.STATEMENTS, statements.to_statements(validated_df))
    write(tables.EPS_DOCUMENTS, statements.eps_documents(raw_df, validated_df))


def accept_suggestions(
    inputs: Inputs, transaction: Transaction, accepted_df: DataFrame | None = None
) -> None:
    """Add each ``label`` as an alias of its ``suggested_label`` and save the dictionary.

    By default, all suggestions for the raw documents are accepted.
    """
    if accepted_df is None:
        raw_df = read_all_documents(inputs, transaction)
        accepted_df = labels.suggest_label_mappings(raw_df, inputs.dictionary)
    updated_dictionary = load_label_dictionary(inputs, transaction).with_aliases(
        transaction.keep(accepted_df)
    )
    transaction.replace(tables.LABEL_DICTIONARY, updated_dictionary.lines)
    transaction.replace(tables.LABEL_RULES, updated_dictionary.rules)


def reprocess_quarantined(inputs: Inputs, transaction: Transaction) -> None:
    """Revalidate only the documents quarantined for unknown labels, and store those that pass."""
    quarantined_df = read_quarantined(transaction, VALIDATE_DOCUMENTS).filter(
        F.col("reason") == "unknown_label"
    )
    raw_df = read_all_documents(inputs, transaction)
    retry_df = statements.with_roles(
        raw_df.join(quarantined_df, "seq", "left_semi"), raw_df
    )
    validated_df = _validate_documents(
        transaction, retry_df, load_label_dictionary(inputs, transaction)
    )
    transaction.append(tables.STATEMENTS, statements.to_statements(validated_df))
    transaction.append(
        tables.EPS_DOCUMENTS, statements.eps_documents(raw_df, validated_df)
    )
    transaction.append(
        tables.RECOVERED_DOCUMENTS, validated_df.filter(F.col("status") == "ok")
    )


def _validate_documents(
    transaction: Transaction, documents_df: DataFrame, dictionary: LabelDictionary
):
    """Validate documents in a new run, upsert the results and update the quarantine table."""
    validated_df = transaction.share(
        statements.validate_documents(documents_df, dictionary)
    )
    verdicts_df = statements.verdicts(validated_df, dictionary)
    transaction.upsert(
        tables.VERDICTS, verdicts_df.withColumn("run", F.lit(_start_run(transaction)))
    )
    if transaction.has(tables.QUARANTINE):
        quarantined_df = read_quarantined(transaction, VALIDATE_DOCUMENTS)
        release_from_quarantine(
            transaction,
            quarantined_df.join(validated_df.select("seq"), "seq", "left_semi"),
        )
    quarantine(
        transaction, statements.statement_rejects(validated_df, VALIDATE_DOCUMENTS)
    )
    return validated_df


def _start_run(transaction: Transaction) -> int:
    """Increment and return the run number. Runs with nothing to process are numbered too."""
    transaction.progress[LAST_RUN_KEY] = transaction.progress.get(LAST_RUN_KEY, 0) + 1
    return transaction.progress[LAST_RUN_KEY]
