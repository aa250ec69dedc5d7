"""The text operators applied to a folder of tables.

Every job takes ``(spark, folder)`` and covers the whole table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm import (
    decontamination,
    line_templates,
    mixing,
    quality,
    secrets,
    simhash,
    token_archive,
    toxicity,
    url_filter,
)
from orderhouse.llm.common import stored
from orderhouse.llm.vector_codes import VectorCodes
from orderhouse.sources.lake import Lake
from orderhouse.sources.tables import read_table

ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, to keep one document of each."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    mix = mixing.SourceMix(read_table(spark, folder, "documents"))
    return mix.words_taken().select("doc_id", "size", "source_size", "target", "taken")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    judged = url_filter.judge_urls(read_table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which."""
    match = decontamination.benchmark_matches(read_table(spark, folder, "benchmark"), F.col("text"))
    found = read_table(spark, folder, "documents").select("doc_id", match.alias("match"))
    hit = decontamination.words_hit(F.col("match"))
    return found.select(
        "doc_id",
        "match.n_words",
        hit.alias("n_hit"),
        F.size("match.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("match.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that has not seen a third of the labels.

    Documents whose id has a CRC-32 of 1 modulo 3 are held out of training.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, by kind and place."""
    docs = read_table(spark, folder, "documents").select("doc_id", secrets.find_secrets(F.col("text")).alias("spans"))
    of_kind = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("entropy"))
    return docs.select(
        "doc_id",
        *(of_kind(k).alias(f"n_{name}") for k, name in enumerate(secrets.KINDS[:3])),
        F.sha2(secrets.span_names(known).cast("binary"), 256).alias("base_sha256"),
        secrets.span_names(F.col("spans")).alias("spans"),
    )


def archived_tokens(docs: DataFrame) -> DataFrame:
    """Write the documents' token ids to a new archive and list what it holds."""
    spark = docs.sparkSession
    path = Lake.for_run(spark, "llm").path("tokens", "archive")
    token_archive.write_tokens(docs, path, token_archive.tokenizer_text())
    return token_archive.read_tokens(spark, path).select(
        "doc_id",
        "start",
        (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The place, length and checksum of every document in a token archive of all documents."""
    return archived_tokens(read_table(spark, folder, "documents"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    cleaned = line_templates.drop_recurring_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_dropped")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding as a short code, with its error and the error of all vectors with its label."""
    codes = VectorCodes(read_table(spark, folder, "embeddings"))
    coded = stored(codes.encoded(), "vector_codes")
    # One row a label; written first, so that the planner knows its size.
    labels = stored(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codes.fingerprint()).alias("codebooks_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document with a model that has not seen a fifth of the labels.

    Documents whose id has a CRC-32 that 5 divides are held out of training.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
