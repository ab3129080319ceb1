"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept and is written
to the cluster's shared folder before the next one starts, so a lost executor
or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.llm.language import UNKNOWN, identify_languages, train_on
from adscope.llm.mixing import mix_sources
from adscope.llm.packing import default_tokenizer_file, pack_documents
from adscope.llm.repeated_lines import drop_repeated_lines
from adscope.llm.simhash import drop_near_duplicates
from adscope.llm.storage import corpus_table, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is recognised; fill in missing labels."""
    rows = docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))
    found = identify_languages(rows, train_on(docs.select("text", "lang"))).filter(F.col("lang_pred") != UNKNOWN)
    filled = {"text": F.col("text"), "lang": F.coalesce("document.lang", "lang_pred")}
    return found.select(*[filled.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that repeat earlier text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def single_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources to their weights and put all in the order of the mix.

    Places in the mix are spread evenly, so equal slices of them are partitions
    of about one size.
    """
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.least(F.floor(F.col("mix_position") * slices), F.lit(slices - 1)).cast("int")
    return mix_sources(docs).repartitionById(slices, place).sortWithinPartitions("mix_position").select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("language", known_language),
    ("repeated lines", unrepeated_lines),
    ("near duplicates", single_copies),
    ("source mix", weighted_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
