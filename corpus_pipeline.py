"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and tokenisation.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
See each stage's operator for how it handles null, empty and duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.jobs import BYTE_VOCABULARY, read_table
from starmart.llm.language import fit_language_model
from starmart.llm.repeats import remove_duplicate_spans
from starmart.llm.runtime import prepare_session
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.token_ids import unpack_ids, resolve_tokenizer_file
from starmart.storage.snapshot import save_result

MIN_LANGUAGE_SCORE = 0.5
# Fifty three-letter words plus spaces: low enough to detect any prose passage longer than fifty words.
MIN_PASSAGE_BYTES = 200


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the ``lang`` labels and keep documents scoring at least ``MIN_LANGUAGE_SCORE``.

    Documents whose text is null or has no letters are dropped. A missing or incorrect ``lang`` is left
    unchanged and does not exclude a document, but if no document is labelled, the result is empty.
    """
    prepare_session(spark)
    return docs.filter(
        fit_language_model(docs).identify("text")["score"] >= MIN_LANGUAGE_SCORE
    )


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    prepare_session(spark)
    return drop_near_duplicates(docs)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each passage of at least 200 bytes, and recompute ``n_chars``.

    Documents left empty are dropped.
    """
    prepare_session(spark)
    deduplicated = remove_duplicate_spans(docs, MIN_PASSAGE_BYTES)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share 13 of 16 consecutive words with an item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with lossless byte-level BPE ``token_ids`` and their count, ``n_tokens``."""
    prepare_session(spark)
    ids = unpack_ids(
        ByteBpe(spark, resolve_tokenizer_file(BYTE_VOCABULARY)).encode("text")
    )
    return (
        docs.withColumn("token_ids", ids)
        .withColumn("n_tokens", size("token_ids").cast("long"))
        .drop("text")
    )


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("suffix_array_dedup", remove_duplicate_passages),
    ("benchmark_decontamination", decontaminate_documents),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's output is written as Parquet to ``output/<stage>`` or scratch space, then read by the next stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_result(stage(spark, docs, sf_dir), output and f"{output}/{name}")
    return docs
