"""Runnable jobs over a folder of training-data tables: documents, labels, pages, embeddings, benchmark.

Each function takes a session and the folder, reads whole tables and returns
its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import trialframe
from trialframe.llm import (
    benchmark_overlap,
    language_network,
    mixing,
    near_duplicates,
    near_vectors,
    ngram_scores,
    page_text,
    quality,
    ranked_search,
    repeated_passages,
    sharding,
    toxicity,
)
from trialframe.llm.labelled_pages import labelled_pages
from trialframe.session import ship_package


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder; also makes this package importable on the executors."""
    ship_package(spark, trialframe)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id's digits."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards that depend on its id alone, with its size and checksum."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(docs, 16, ("doc_id", "text_crc32"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many go because a 20-word passage stood earlier, and a digest of the rest."""
    kept = repeated_passages.remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, without menus, notices, adverts, forms and comments."""
    weights = page_text.train_page_model(labelled_pages())
    texts = page_text.extract_main_text(table(spark, folder, "pages"), weights)
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in every document, and whether it is reported as toxic."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return toxicity.toxicity_scores(docs, toxicity.train_toxicity(docs, labels))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of training for checking."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(_fold(5) != 0)
    scores = quality.quality_scores(docs, quality.train_quality(docs, labels))
    return scores.select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"),
    )


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document, by a model of nine tenths of them and by their word counts alone."""
    docs = table(spark, folder, "documents")
    learnt = _fold(10) != 0
    scores = ngram_scores.with_word_base(docs, learnt, ngram_scores.train_filter(docs.where(learnt)))
    return scores.withColumn("held_out", ~learnt)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector its links at cosine 0.95 or more and its group."""
    return near_vectors.near_vector_groups(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the size of its shingle set, its group of near copies and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def _domains(spark: SparkSession, folder: str, docs: DataFrame) -> mixing.DomainModel:
    """Sources as domains, learnt from the documents that the labels table covers."""
    covered = table(spark, folder, "labels").select("doc_id").distinct()
    named = table(spark, folder, "documents").select("doc_id", "source").join(covered, "doc_id", "left_semi")
    return mixing.train_domains(docs, named, "source", origin="source")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often every document is to be used so that the sources' tokens meet flattened shares."""
    docs = table(spark, folder, "documents")
    return mixing.mixing_rates(docs, _domains(spark, folder, docs), origin="source")


def documents_with_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and the share of it that is there."""
    return benchmark_overlap.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, of all documents."""
    return ranked_search.best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a network that three quarters of them have trained."""
    docs = table(spark, folder, "documents")
    found = language_network.predict_languages(docs, language_network.train_network(docs.where(_fold(4) != 2)))
    return found.withColumn("held_out", _fold(4) == 2).select("doc_id", "held_out", "lang_pred", "score")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_good(docs, quality.train_quality(docs, table(spark, folder, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_untested(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return benchmark_overlap.drop_contaminated(docs, table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources until the sources' tokens meet their targets."""
    return mixing.mix(docs, _domains(spark, folder, docs), origin="source")


def place_in_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's shard and its place there."""
    return sharding.assign_shards(docs).drop("grown_shard")
