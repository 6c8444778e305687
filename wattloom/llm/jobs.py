"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes full tables.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label). Large
outputs are reported as checksums; call the operators directly to get the full outputs.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    log2,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from wattloom.llm import (
    cap_filters,
    extraction,
    infilling,
    language,
    likelihood,
    mixing,
    packing,
    periodic,
    ppm,
    sharding,
    simhash,
    sketches,
    token_store,
    toxicity,
    unigrams,
)
from wattloom.llm.batches import limit_arrow_batch_size
from wattloom.llm.tokens import tokenizer_path
from wattloom.session import run_concurrently, new_scratch_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
# Equivalent DuckDB SQL queries for some of the jobs, each named after its job.
SQL_DIR = Path(__file__).parent / "sql"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``, for deterministic holdout splits."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    texts = extraction.extract_main_text(table(spark, data_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest document id in its near-duplicate cluster."""
    groups = simhash.near_duplicates(
        table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each document piece."""
    return build_packed_pieces(table(spark, data_dir, "documents")).drop("ids")


def build_packed_pieces(documents: DataFrame) -> DataFrame:
    """Return each packed piece with its position and token ``ids``, encoded as little-endian uint32."""
    pieces = packing.unpack_sequences(
        packing.pack_sequences(
            documents, tokenizer_path("word_bpe_49k.json"), end_id=1, capacity=2048
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    position_cols = "sequence_id", "offset", "size_class"
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols, "ids"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of equal byte size, partitioned by language, source and length."""
    documents = table(spark, data_dir, "documents")
    documents = documents.withColumn(
        "text_crc32", crc32(coalesce("text", lit("")).cast("binary"))
    )
    sharded = sharding.assign_shards(
        documents, ["lang", "source", "n_chars"], shards=40, keep=["text_crc32"]
    )
    # Shard boundaries depend on byte size, so assignments are not stable when a shard is added and grown_shard is null.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on 80% of the labels."""
    scored = toxicity.score_toxicity(
        table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (
        (col("toxicity") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        col("toxicity").alias("score"),
        predicted,
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = table(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return toxicity.fit_toxicity(table(spark, data_dir, "documents"), labels)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that can be diffed against that of a later version."""
    return sketches.fingerprint_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def compute_version_similarity(versions: DataFrame) -> DataFrame:
    """Fingerprint ``text`` and ``edited``, and compute the similarity of ``text`` to ``edited`` and ``next_text``."""
    source_cols = {
        "fingerprint": "text",
        "edited_fingerprint": "edited",
        "next_fingerprint": "next_text",
    }
    fingerprints = limit_arrow_batch_size(versions).select(
        "doc_id",
        length("text").cast("long").alias("n_chars"),
        sha2("edited", 256).alias("edited_sha256"),
        *(
            sketches.fingerprint(text_col).alias(name)
            for name, text_col in source_cols.items()
        ),
    )
    edited_diff, next_diff = (
        sketches.diff_fingerprints("fingerprint", other_col)
        for other_col in ("edited_fingerprint", "next_fingerprint")
    )
    return fingerprints.select(
        *fingerprints.columns[:-1],
        edited_diff["likeness"].alias("near_edited"),
        next_diff["likeness"].alias("near_next"),
        size(edited_diff["removed"]).alias("paragraphs_removed"),
        size(edited_diff["added"]).alias("paragraphs_added"),
        edited_diff["cells"].alias("cells"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges to near duplicates with the same label, and the smallest id in its cluster."""
    return cap_filters.near_duplicates(
        table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document in a mixture whose source weights cycle through 5, 2, 1."""
    return build_source_mix(table(spark, data_dir, "documents")).taken()


def build_source_mix(documents: DataFrame) -> mixing.SourceMixture:
    return mixing.mix_sources(
        documents, mixing.cyclic_weights(5, 2, 1), budget=1.0, max_epochs=3
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    documents = table(spark, data_dir, "documents")
    predicted = language.identify_languages(documents, train_language_model(documents))
    return predicted.select(
        "doc_id",
        in_fold(2, 4).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def train_language_model(documents: DataFrame) -> language.LanguageModel:
    return language.fit_languages(documents.filter(~in_fold(2, 4)))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed planes, then read them back and return counts and checksums."""
    path = new_scratch_path(spark, "tokens")
    token_store.write_tokens(
        table(spark, data_dir, "documents"),
        path,
        tokenizer_path("byte_bpe_50k.json"),
        end_id=2,
    )
    n_tokens = (length("ids") / packing.ID_BYTES).cast("long").alias("n_tokens")
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a line-level fill-in-the-middle example per document, and checksum it and the text restored from it."""
    examples = infilling.fill_in_middle(
        table(spark, data_dir, "documents"), seed=7, percent=100, spm_percent=50
    )
    digests = sha2("output", 256).alias("output_sha256"), sha2(
        infilling.restore_original_text(), 256
    ).alias("restored_sha256")
    return examples.select(
        "doc_id",
        col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        *digests,
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under PPM and unigram models trained on 90% of the documents."""
    documents = table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    fit_fns = unigrams.fit_unigrams, ppm.fit_partial_matching
    unigram_model, ppm_model = run_concurrently(
        spark, lambda fit: fit(documents.filter(~held_out)), fit_fns
    )
    return likelihood.score_texts(
        documents, {"words": unigram_model, "bytes": ppm_model}
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("words.keys").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        col("words.log10_p").alias("base_score"),
        col("bytes.log10_p").alias("score"),
        (-log2(lit(10)) * col("bytes.log10_p") / col("bytes.keys")).alias(
            "bits_per_byte"
        ),
    )


def periodic_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's periodic runs of 24+ words, its most repeated run, and its text without repeats."""
    return summarize_periodic_runs(table(spark, data_dir, "documents"))


def summarize_periodic_runs(documents: DataFrame) -> DataFrame:
    with_runs = periodic.find_runs(
        documents.select("doc_id", "text"), min_words=24, min_repeats=3
    )
    fields = ("start", "length", "period")
    top_run = col("top")
    lines = transform(
        "runs",
        lambda run: concat(concat_ws(",", *(run[name] for name in fields)), lit("\n")),
    )
    return with_runs.withColumn("top", periodic.most_repeated_run()).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        *(top_run[name].alias(name) for name in fields),
        call_function("div", 1000 * top_run["length"], top_run["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


JOBS = [
    page_texts,
    simhash_groups,
    packed_pieces,
    document_shards,
    toxicity_scores,
    document_fingerprints,
    embedding_groups,
    source_mix,
    document_languages,
    stored_tokens,
    infill_examples,
    text_likelihoods,
    periodic_runs,
]
