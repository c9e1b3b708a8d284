"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it
kept, and returns a DataFrame that is stored as Parquet before the next one
reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.llm.language import fit_languages, identify_languages
from aislewise.llm.near_duplicates import is_marked, mark_of, marked_ids, near_duplicates
from aislewise.llm.packing import pack_documents
from aislewise.llm.phrase_index import contaminated_documents
from aislewise.llm.saved import saved
from aislewise.llm.secrets import find_secrets, masked_text
from aislewise.llm.tokens import tokenizer_path
from aislewise.sources.files import work_dir


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` of its own for every row, the same whenever
    they are read.  A ``doc_id`` may be null or repeated with another text.

    A row of a stored table is known by its file and its place in it, so its
    text need not be stored again.  Rows from elsewhere are stored with their
    keys until the stage is done.
    """
    try:
        paths = docs.select(F.col("_metadata.file_path").alias("file_path")).distinct()
    except AnalysisException:  # not read from files
        return saved(docs.withColumn("row_key", F.monotonically_increasing_id()))
    numbers = saved(paths.select("file_path", F.row_number().over(Window.orderBy("file_path")).alias("file_number")))
    return (docs.select("*", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"))
            .join(F.broadcast(numbers), "file_path")
            .select(*docs.columns, (F.col("file_number") * F.lit(2**40) + F.col("row_index")).alias("row_key")))


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The ``rows`` whose ``row_key`` is no ``id`` of ``dropped``.  Only rows
    that a bitmap of the dropped ones can't clear are shuffled with their texts."""
    dropped = saved(dropped)
    sent = rows.sparkSession.sparkContext.broadcast(marked_ids(dropped))

    @F.pandas_udf("boolean")
    def marked(mark: pd.Series) -> pd.Series:
        return pd.Series(is_marked(sent.value, mark.to_numpy()))

    doubtful = marked(mark_of("row_key"))
    return rows.where(~doubtful).union(
        rows.where(doubtful).join(dropped.withColumnRenamed("id", "row_key"), "row_key", "left_anti").select(rows.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those unlike every language of the labelled documents."""
    return identify_languages(docs, fit_languages(docs)).where("lang_accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = numbered(docs)
    copies = near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "text")).where("not kept")
    return without(rows, copies.select(F.col("doc_id").alias("id"))).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are benchmark passages."""
    rows = numbered(docs)
    found = contaminated_documents(rows.select(F.col("row_key").alias("doc_id"), "text"),
                                   spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("contaminated")
    return without(rows, found.select(F.col("doc_id").alias("id"))).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; no document is dropped."""
    found = find_secrets(docs, work_dir(spark, "secrets") + "/ledger")
    text = masked_text(F.col("text"), F.col("findings"))
    n_chars = F.when(F.size("findings") > 0, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return found.withColumns({"text": text, "n_chars": n_chars}).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of 2048."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark texts", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    folder, docs = work_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
