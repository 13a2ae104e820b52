"""One entry point per operator: ``(spark, folder) -> DataFrame`` over whole tables.

``folder`` holds ``documents.parquet``, ``labels.parquet``, ``pages.parquet``, ``embeddings.parquet``
and ``benchmark.parquet``. Tokenizer files come from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm import (
    archives,
    bpe,
    lexical_search,
    line_dedup,
    mixing,
    near_documents,
    near_vectors,
    packing,
    passages,
    quality_model,
    quality_rules,
    render,
    resampling,
)
from worklens.llm.tables import read_table, saved
from worklens.session import new_run_dir


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer file; tasks get the text, not the path."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives, gives each record its own gzip member and reads them back."""
    run = new_run_dir(spark, "archives")
    pages = read_table(spark, folder, "pages")
    kind = pages.schema["page_id"].dataType
    archives.write_archives(pages, f"{run}/streams", partial(saved, job="archives"))
    archives.normalise_archives(spark, f"{run}/streams", f"{run}/records").write.parquet(f"{run}/index")
    read = archives.read_archives(spark, f"{run}/records")
    number = {c: F.expr(f"try_cast({c} AS {kind.simpleString()})") for c in ("record_id", "refers_to")}
    return read.select(
        number["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", number["refers_to"].alias("refers_to")
    )


def render_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page, laid out as a browser would."""
    return render.visible_text(read_table(spark, folder, "pages"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a model learned from three quarters of the labels.

    Rows whose CRC-32 of the id, as text, leaves 2 on division by 4 are held out.
    """
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = quality_model.fit_quality_model(docs, labels.where(~held_out))
    scored = quality_model.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def pack_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with one copy kept of each line of the corpus, near copies included."""
    return line_dedup.remove_repeated_lines(read_table(spark, folder, "documents"))


def remove_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in every document without passages that an earlier one has."""
    return passages.passage_digests(read_table(spark, folder, "documents"))


def group_near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_documents.near_duplicates(read_table(spark, folder, "documents"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encoding_digests(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The number of near-duplicates of each embedding and the group it belongs to."""
    return near_vectors.near_vectors(read_table(spark, folder, "embeddings"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return quality_rules.apply_quality_rules(docs, quality_rules.fit_quality_trees(docs, labels))


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mix_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of half as many words again as there are takes of every document, sources weighing 3, 1 and 2 in turn."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), F.array("source"))
    own = F.get("taken", F.lit(0))
    return mixed.select("doc_id", "size", own["source_size"].alias("source_size"), own["target"].alias("target"), own["words"].alias("taken"))


def resample_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of all documents of 20 words or more, drawn by how much they look like the benchmark's texts."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
