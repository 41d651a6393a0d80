"""Jobs that run the corpus operators on a directory of ``documents``, ``labels`` and ``benchmark`` tables.

``documents`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``. ``labels`` has 0/1
``quality`` and ``toxic`` labels for a subset of ids, and ``benchmark`` has ``item_id`` and ``text``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    crc32,
    explode,
    floor,
    lit,
    log2,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from starmart.llm.byte_bpe import ByteBpe
from starmart.llm.decontamination import build_contamination_report
from starmart.llm.language import fit_language_model
from starmart.llm.quality import fit_quality_model
from starmart.llm.repeats import mark_duplicate_spans
from starmart.llm.runtime import to_utf8_bytes, to_valid_text, prepare_session
from starmart.llm.sharding import assign_shards, stored_size
from starmart.llm.simhash import find_near_duplicate_groups
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.token_ids import token_count, resolve_tokenizer_file
from starmart.llm.toxicity import fit_toxicity_model
from starmart.llm.word_tokens import WordTokenizer
from starmart.storage.scratch import new_scratch_path

BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
NUM_SHARDS = 8


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Prepare the session for the corpus operators and read a Parquet table from ``data_dir``."""
    prepare_session(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the held-out fold. Documents with a null id are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _predict_labels(documents: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored_df = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with one of five folds ``held_out`` from training.

    Uses positive-unlabeled learning: labels supply the positives and the class prior, but no negative examples.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(
        ~held_out & col("toxic").isin(0, 1)
    )
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    model = fit_toxicity_model(
        documents.filter(~held_out), labels.filter("toxic = 1"), prior
    )
    return _predict_labels(documents, held_out, model.score("text"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with one of three folds ``held_out`` from training.

    The only metadata feature is the log2 bucket of ``n_chars``, so no language or source is favoured.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", col("quality").alias("label"))
    )
    model = fit_quality_model(documents, labels, metadata=[floor(log2("n_chars"))])
    return _predict_labels(documents, held_out, model.score("text"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one of four folds ``held_out`` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    prediction = fit_language_model(documents.filter(~held_out)).identify("text")
    predictions_df = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions_df.select(
        "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component of near-duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document effect of removing all duplicate 400-byte substrings, including first occurrences."""
    return mark_duplicate_spans(
        read_table(spark, data_dir, "documents"), keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match a benchmark item on 13 of 16 consecutive words, and list the matching items."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer = ByteBpe(spark, resolve_tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    # A single-element ``explode`` stops the optimizer from re-encoding the text for each reference to the ids.
    return documents.select(
        "doc_id", explode(array(tokenizer.encode("text"))).alias("ids")
    ).select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    documents = read_table(spark, data_dir, "documents")
    path = output or new_scratch_path(spark, "tokens")
    tokenizer = WordTokenizer(
        spark, resolve_tokenizer_file(WORD_VOCABULARY, tokenizer_dir)
    )
    write_token_files(
        documents, to_valid_text("text"), path, tokenizer.batch_encoder(END_OF_DOCUMENT)
    )
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight contiguous shards of roughly equal byte size.

    ``law`` names the balancing metric. ``grown_shard`` is null because adding a shard moves every boundary.
    """
    sizes_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size("text").alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
    )
    return assign_shards(sizes_df, NUM_SHARDS, col("size")).withColumn(
        "grown_shard", lit(None).cast("int")
    )
