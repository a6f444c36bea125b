"""Ready-made jobs over the corpus tables, each ``f(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (language, licenses, mixing, neighbours, phrases, pieces, pii, quality, ranked, simhash, token_files,
                        toxicity)
from tarmac.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("TOKENIZER_DIR must name the folder with the tokenizer files")
    return os.path.join(folder, name)


def _held_out(folds: int, fold: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, by a model that never saw the labels of the held-out ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    sample = toxicity.labelled_texts(docs, labels.filter(~_held_out(5, 0)))
    model = toxicity.train(sample["text"].tolist(), sample["toxic"].to_numpy())
    return docs.select("doc_id", _held_out(5, 0).alias("held_out"), toxicity.toxicity(spark, F.col("text"), model).alias(
        "score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, by a model that never saw the held-out ones."""
    docs = read_table(spark, data_dir, "documents")
    sample = language.labelled_texts(docs.filter(~_held_out(4, 2)))
    model = language.train(sample["text"].tolist(), sample["lang"].tolist())
    return docs.select("doc_id", _held_out(4, 2).alias("held_out"), language.language(spark, F.col("text"), model).alias(
        "found")).select("doc_id", "held_out", "found.*")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the documents' token ids to binary files and reads each document back by its key."""
    docs = read_table(spark, data_dir, "documents")
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        store = token_files.write_store(spark, docs, f.read(), end_id=2)
    return token_files.look_up(spark, token_files.document_keys(docs), store).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents consist of or state in a line."""
    return licenses.license_matches(read_table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", pii.personal_data(F.col("text")).alias("found")).select("doc_id", "found.*")


def quality_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of each document, and whether it passes under its host's verdict."""
    return quality.quality_report(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_failed", "host_rate", "host_bad")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    rows = mixing.sized(read_table(spark, data_dir, "documents"))
    return mixing.take(rows, mixing.cycled_weights(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document, and whether they decode to its text."""
    model = pieces.read_model(tokenizer_file("piece_bpe_32k.model"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = pieces.encode(spark, docs, model, lossless="lossless")
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", "lossless")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked.ranked(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of each language whose words belong together."""
    return phrases.collocations(spark, read_table(spark, data_dir, "documents"))
