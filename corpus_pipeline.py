"""Turn a folder of documents into a token archive for training.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before has kept.  ``run`` applies them in order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderhouse.llm import jobs
from orderhouse.llm.common import stored
from orderhouse.llm.decontamination import remove_contaminated
from orderhouse.llm.mixing import SourceMix
from orderhouse.llm.simhash import drop_near_duplicates
from orderhouse.llm.toxicity import drop_toxic, fit_toxicity
from orderhouse.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that a model of the labelled documents finds toxic."""
    model = fit_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return drop_toxic(docs, model)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that share a passage with a benchmark item."""
    return remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw blocks of text from the sources by weight; a row is a document's part of a block."""
    return SourceMix(docs).documents().withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token archive and list the place, length and checksum of each row's tokens."""
    return jobs.archived_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mix", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "documents")
    return STAGES[-1][1](spark, docs, folder)
