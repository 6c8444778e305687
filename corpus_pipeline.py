"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``. Its output is written to Parquet and read back
as the next stage's ``docs``, so losing an executor only recomputes tasks of the current stage. All stages
but the last return rows of ``docs`` unchanged, including any extra columns. Texts are never truncated,
and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from wattloom.llm import jobs, language, simhash, toxicity
from wattloom.session import materialize

MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled data. Null and empty texts are kept.

    Each row is scored on its text alone, so duplicate rows and null ids do not affect the result.
    """
    scored_df = toxicity.score_toxicity(
        _pack_rows(docs), jobs.train_toxicity_model(spark, data_dir)
    )
    return _filter_and_unpack_rows(
        scored_df, col("toxicity") < toxicity.TOXICITY_THRESHOLD
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` for one of the corpus languages.

    Null texts and texts with no letters are dropped.
    Each row is scored on its text alone, so duplicate rows and null ids do not affect the result.
    """
    predictions_df = language.identify_languages(
        _pack_rows(docs), jobs.train_language_model(docs)
    )
    return _filter_and_unpack_rows(
        predictions_df, col("lang_score") >= MIN_LANGUAGE_SCORE
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of near duplicates.

    Null, empty and blank texts form one group. Rows are deduplicated by id, and rows with a null id are dropped.
    """
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample documents according to the source mix, emitting each zero to three times under the same id.

    Texts with no words and rows with a null id are never sampled. Rows that share an id count as one document.
    A null source is treated like any other source. Each output file is sorted by the mixing schedule.
    """
    return jobs.build_source_mix(docs).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into 2048-token sequences and return each piece's ``ids`` and position.

    A null or empty text encodes to just the end-of-text token. Duplicate rows and rows with a null id are packed too.
    """
    return jobs.build_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unidentified),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ``STAGES`` to the table ``documents``, keeping each result below ``spark.checkpoint.dir``."""
    docs = jobs.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select the text and a struct of the full row, so operators cannot overwrite the input columns."""
    return docs.select("text", struct("*").alias("row"))


def _filter_and_unpack_rows(scored_df: DataFrame, condition: Column) -> DataFrame:
    return scored_df.filter(condition).select("row.*")
