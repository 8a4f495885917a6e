"""Full-table queries for each corpus operator. Each takes a SparkSession and the input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.byte_pairs import ByteVocabulary, encode_texts
from ledgerloom.llm.corpus import read_table, read_vocabulary
from ledgerloom.llm.language import fit_language_model, identify_language
from ledgerloom.llm.main_text import main_text
from ledgerloom.llm.near_duplicates import find_near_duplicate_groups
from ledgerloom.llm.packing import tokenize_into_pieces, pack_pieces
from ledgerloom.llm.repeated_passages import find_repeats
from ledgerloom.llm.sentence_pieces import PieceModel, encode_and_verify
from ledgerloom.llm.similar_vectors import find_similar_vector_groups
from ledgerloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    toxicity_score,
)
from ledgerloom.llm.url_filter import ALLOW, BLOCK, classify_urls

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, of=4)
    prediction = identify_language(
        fit_language_model(docs.filter(~is_held_out)), F.col("text")
    )
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("guess")
    ).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score"
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the manual labels."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(1, of=3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    score = toxicity_score(model, F.col("text"))
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and flag whether its ids round-trip to the text."""
    model = PieceModel.parse(read_vocabulary(PIECE_MODEL, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    encoded = docs.select(
        "doc_id", encode_and_verify(model, F.col("text")).alias("encoded")
    )
    return encoded.select("doc_id", "encoded.*").withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked according to ``URL_RULES``."""
    rules_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rules_array))
        .toDF("verdict", "host", "path")
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its ids."""
    tokenizer_json = read_vocabulary(PACKING_TOKENIZER, tokenizer_dir).decode()
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_json, END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return find_similar_vector_groups(read_table(spark, data_dir, "embeddings"))


def measure_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document repeats earlier 100-byte passages, and hash the rest."""
    return find_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    articles = pages.select("page_id", "url", main_text(F.col("html")).alias("text"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def round_trip_byte_pairs(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its ids and decoded text."""
    vocabulary = ByteVocabulary.from_ranks(read_vocabulary(BYTE_RANKS, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(docs, vocabulary, round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
