"""The operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns a DataFrame over the whole
table it reads: ``documents``, ``pages``, ``conversations``, ``embeddings``,
``benchmark`` or ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.boilerplate import drop_boilerplate_lines
from ridelake.llm.decontamination import find_leaks
from ridelake.llm.fill_in_middle import fill_in_middle, restored
from ridelake.llm.language import identify_language, train_language
from ridelake.llm.lexical_search import best_documents
from ridelake.llm.perspectives import rotate_perspectives
from ridelake.llm.piece_sampling import load_pieces, sample_and_decode
from ridelake.llm.repeated_text import cut_repeats
from ridelake.llm.repeated_words import cut_repeated_words
from ridelake.llm.simhash import near_duplicate_groups
from ridelake.llm.topk import quantized, top_k_inner_product
from ridelake.llm.toxicity import expected_severity, train_severity
from ridelake.llm.url_reputation import Rule, filter_urls, url_host

URL_RULES: tuple[Rule, ...] = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# A document is toxic when its expected severity reaches this value.
TOXIC_SEVERITY = 0.4


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many documents of its source share.

    Returns ``doc_id``, ``text`` and ``n_dropped``, the number of lines cut.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return drop_boilerplate_lines(docs, dropped="n_dropped").drop("source")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity severity (0 to 2) of every document and whether it is to be rejected.

    Returns ``doc_id``, ``severity`` and ``toxic``.
    """
    docs = table(spark, data_dir, "documents")
    model = train_severity(docs, table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", expected_severity("text", model).alias("severity"))
    return scored.withColumn("toxic", F.col("severity") >= TOXIC_SEVERITY)


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rules, then by its host's reputation.

    A page's outcome is the quality label of the document extracted from it,
    whose id is the number in the url's path.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    labels = table(spark, data_dir, "labels").where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
    doc_id = F.regexp_extract("url", r"://[^/?#]+/(?:[^/?#]+/)*(\d{1,18})(?!\d)", 1)
    outcomes = (
        pages.select(url_host(F.col("url")).alias("host"), doc_id.try_cast("long").alias("doc_id"))
        .join(labels, "doc_id")
        .select("host", (1 - F.col("quality")).alias("bad"))
    )
    return filter_urls(pages, outcomes, URL_RULES)


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as one training example for each of its speakers."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    A third of the documents, told by a checksum of ``doc_id``, is held out
    from training and marked ``held_out``.  Returns ``doc_id``, ``held_out``,
    ``lang_pred`` and ``score``.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the place and quality of the overlap."""
    return find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest ``doc_id`` of the group.
    """
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sampled segmentation of every document, seeded by ``doc_id``, and its decoding.

    Returns ``doc_id``, ``pieces``, ``n_pieces`` and ``lossless``, which says
    whether the decoded pieces equal the text (NULL for a NULL text).
    """
    return with_pieces(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def with_pieces(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with ``pieces``, ``n_pieces`` and ``lossless``."""
    cut = docs.select("doc_id", "text", sample_and_decode(F.col("doc_id"), F.col("text"), load_pieces()).alias("cut"))
    return cut.select(
        "doc_id",
        "text",
        "cut.pieces",
        F.when(F.col("cut.pieces").isNotNull(), F.size("cut.pieces")).alias("n_pieces"),
        (F.col("cut.decoded") == F.col("text")).alias("lossless"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors most similar to each vector whose id is divisible by 50.

    Similarity is the inner product of the components' integers floor(256 * x).
    """
    vectors = table(spark, data_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k_inner_product(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after cutting 50-byte strings that an earlier document holds.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, the checksum of the remaining bytes.
    """
    cut = cut_repeats(table(spark, data_dir, "documents"), length=50)
    return cut.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document after cutting runs of 50 words that an earlier document holds.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the checksum of the
    remaining words with one space between them.
    """
    cut = cut_repeated_words(table(spark, data_dir, "documents"), length=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", F.coalesce(removed, F.lit(0)).alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def documents_like_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that resemble each benchmark item most, by shared terms."""
    return best_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), k=10)


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of the fill-in-the-middle example of every document and of the text rebuilt from it.

    Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``output_sha256`` and
    ``restored_sha256``.
    """
    made = fill_in_middle(table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("form"), F.col("output")), 256).alias("restored_sha256"),
    )
