"""The corpus operations on a folder of tables: ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Every job takes a session and the folder and returns one row per document or page.
Models that predict a column of the documents learn from two thirds of them, chosen by a
checksum of the id, so that the rest can show how well they do.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm import (clustering, decontamination, language, near_duplicates, packing, personal_data, quality,
                             repeated_passages, sharding, tokenization, toxicity, url_trust, whitening)
from retail_lake.sources.workspace import checkpoint_root, job_folder


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic each document is: a score, and 1 from a score of 0.7."""
    docs = _table(spark, sf_dir, "documents")
    model = toxicity.fit(docs.where(~_held_out()), _table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents share 80% of their word pairs, directly or through others."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"), width=2)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts that describe each text, and whether it is good enough to train on."""
    measured = quality.measure(_table(spark, sf_dir, "documents").select("doc_id", "lang", "text"))
    # The counts are kept without the texts, which are thus read once.
    counts = measured.withColumn("row", F.struct("row.doc_id", "row.lang")).checkpoint()
    cutoffs = quality.calibrate(quality.with_labels(counts, _table(spark, sf_dir, "labels")))
    return counts.select("row.doc_id", *quality.MEASURES, "base_failed", quality.accepted(cutoffs).alias("kept"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, with the spans in other languages."""
    docs = _table(spark, sf_dir, "documents")
    model = language.fit(docs.where(~_held_out()))
    return language.predict(docs, model).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "spans")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sixteen shards of near equal size in bytes that keep equal texts together."""
    return sharding.shard_by_size(_table(spark, sf_dir, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "split")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    index = decontamination.store_index(decontamination.build_index(_table(spark, sf_dir, "documents")), job_folder(spark, "positional_index"))
    found = decontamination.search(index, _table(spark, sf_dir, "benchmark"))
    return decontamination.contamination(index, found).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page may be used, by rules on its address or else by the trust in its host."""
    return url_trust.judge(_table(spark, sf_dir, "pages"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(_table(spark, sf_dir, "documents"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    found = personal_data.extract(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    # Spans are kept without the texts, which are thus searched once.
    kept = found.select(F.col("row.doc_id").alias("doc_id"), F.xxhash64("text").alias("text"), "sure", "candidates", "known").checkpoint()
    spans = personal_data.all_spans(personal_data.learn(kept))
    counts = [F.size(F.filter("sure", _is_kind(i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return kept.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("sure")), 256).alias("base_sha256"),
                       personal_data.listed(spans).alias("spans"))


def _is_kind(number: int):
    return lambda span: span.kind == number


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document repeat earlier text, and a digest of what is left."""
    return repeated_passages.remove_repeated(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 32 components of greatest variance of each embedding, uncorrelated and scaled to unit variance."""
    rows, model, error = whitening.whiten(_table(spark, sf_dir, "embeddings"))
    explained = model.variances / model.total_variance if model else []
    parts = [F.struct(F.lit(i + 1).alias("component"), F.col("whitened")[i].alias("whitened"), F.lit(float(share)).alias("explained"))
             for i, share in enumerate(explained)]
    each = F.array(*parts) if parts else F.lit(None).cast("array<struct<component:int,whitened:double,explained:double>>")
    # Beyond some ten million vectors the exact deviation can exceed a long and is then missing.
    return rows.select("vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.inline(each)).select(
        "vec_id", "component", F.lit(model.n if model else 0).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each embedding, its squared distance from the centroid and how tight the clusters are."""
    members, clusters = clustering.cluster(_table(spark, sf_dir, "embeddings"))
    total = clusters.agg(F.sum("inertia")).first()[0]
    entries = F.array_join(F.col("centroid").cast("array<string>"), ",")
    described = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"),
                                F.sha2(entries, 256).alias("centroid_sha256"))
    return members.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def tokenized_documents(spark: SparkSession, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """How many tokens each document has, with digests of their ids and of the bytes they decode to.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names, unless ``rank_file`` is given.
    """
    vocabulary = tokenization.read_vocabulary(spark, rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = tokenization.encode(_table(spark, sf_dir, "documents"), vocabulary)
    return tokenization.decode(encoded, vocabulary).select(
        "doc_id", F.floor(F.octet_length("tokens") / 4).alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"))
