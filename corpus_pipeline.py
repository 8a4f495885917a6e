"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input directory. Every stage
except the last returns a DataFrame with the ``documents`` schema.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.corpus import read_table, read_vocabulary
from ledgerloom.llm.language import fit_language_model, filter_by_language
from ledgerloom.llm.near_duplicates import drop_near_duplicates
from ledgerloom.llm.packing import tokenize_into_pieces, pack_pieces
from ledgerloom.llm.queries import END_OF_DOCUMENT_ID, PACKING_TOKENIZER
from ledgerloom.llm.repeated_passages import remove_repeats
from ledgerloom.llm.toxicity import drop_toxic, fit_toxicity_model
from ledgerloom.scratch import materialize, materialized

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, classifying the full text of each without truncation.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Empty input
    returns an empty DataFrame.
    """
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the corpus languages or contain no letters.

    The model is trained on rows that have a ``lang`` label. If there are none, including when the
    input is empty, the input is returned unchanged. Null and empty texts count as having no
    letters, long texts are not truncated, and duplicate rows are kept or dropped together.
    """
    model = fit_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def filter_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the lowest id once.

    Rows with a null or blank text, or a null id, are never treated as duplicates. Long texts are
    compared in full. Empty input returns an empty DataFrame.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen 100-byte passages and recompute ``n_chars``. No rows are dropped.

    A null text stays null and gets a null ``n_chars``. Long texts are searched in full, and
    duplicate rows count as one document. Empty input returns an empty DataFrame.
    """
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 4096-token sequence.

    A null or empty text yields only the end-of-document id, and a long text is split into several
    chunks. Duplicate rows are packed separately. Empty input returns an empty DataFrame.
    """
    tokenizer = read_vocabulary(PACKING_TOKENIZER).decode()
    return pack_pieces(tokenize_into_pieces(docs, tokenizer, END_OF_DOCUMENT_ID))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", filter_toxicity),
    ("language_id", filter_language),
    ("minhash_near_dedup", filter_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    Results are written to the shared checkpoint directory, and only the final one is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with ExitStack() as exit_stack:
        for _, stage in cleaning_stages:
            docs = exit_stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(last_stage(spark, docs, sf_dir))
