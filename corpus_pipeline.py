"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.llm.line_dedup import remove_repeated_lines
from worklens.llm.near_documents import near_duplicates
from worklens.llm.packing import pack_documents
from worklens.llm.passages import texts_without_repeats
from worklens.llm.quality_rules import apply_quality_rules, fit_quality_trees
from worklens.llm.queries import tokenizer_file
from worklens.llm.tables import read_table, saved


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one named ``row``, so that no name can clash with an operator's own."""
    others = [F.col(c).alias(f"column{k}") for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("whole"), *others).alias("row"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from packed ``rows``; ``n_chars`` follows the text."""
    values = {c: F.col(f"row.column{k}") for k, c in enumerate(docs.columns)} | {"doc_id": F.col("doc_id"), "text": F.col("text")}
    if "n_chars" in docs.columns:
        values["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return rows.select(*(values[c].alias(c) for c in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, each row judged by itself."""
    rules = fit_quality_trees(docs, read_table(spark, sf_dir, "labels"))
    return _unpacked(apply_quality_rules(_packed(docs), rules, carried=("text", "row")).where("kept"), docs)


def keep_one_of_each_line(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand elsewhere; those left without text go."""
    return _unpacked(remove_repeated_lines(_packed(docs), carried=("row",)).where(F.col("text").rlike(r"\S")), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, linked from a similarity of 0.8.

    Rows that share an id stay or go together, and rows without an id stay.
    """
    gone = near_duplicates(docs, percent=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def remove_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without text go."""
    return _unpacked(texts_without_repeats(_packed(docs), carried=("row",)).where(F.col("text").rlike(r"\S")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document with their sequence and place."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", keep_one_of_each_line),
    ("near_dedup", keep_one_of_each_group),
    ("passage_dedup", remove_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each works on the table that the one before wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
