"""Prepare a document corpus for language-model training.

The stages reject toxic documents, cut boilerplate lines, keep one document of
each near-duplicate group, drop documents that repeat benchmark items, and
split what is left into vocabulary pieces.  Each stage takes the documents that
the stage before it kept and returns their columns unchanged; the last returns
the pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.boilerplate import drop_boilerplate_lines
from ridelake.llm.common import broadcast_if_small
from ridelake.llm.decontamination import drop_leaking_documents
from ridelake.llm.queries import TOXIC_SEVERITY, table, with_pieces
from ridelake.llm.simhash import near_duplicate_groups
from ridelake.llm.toxicity import expected_severity, train_severity
from ridelake.operators.ranking import reliable_checkpoint


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected toxicity severity is below the limit."""
    model = train_severity(docs, table(spark, sf_dir, "labels"))
    return docs.where(expected_severity("text", model) < TOXIC_SEVERITY)


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that are common on their source; ``n_chars`` follows the text."""
    return drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = near_duplicate_groups(docs, shingle=3, max_bits=3)
    copies = reliable_checkpoint(groups.where("doc_id <> component_id").select("doc_id"))
    return docs.join(broadcast_if_small(copies, 64), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return drop_leaking_documents(docs, table(spark, sf_dir, "benchmark"))


def split_into_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id`` and ``text`` with one sampled segmentation and whether it decodes to the text."""
    return with_pieces(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", cut_boilerplate),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", split_into_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, storing what each one keeps."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir))
    return docs
