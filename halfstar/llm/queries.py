"""Named queries that run the corpus operators with default settings on a data directory.

Each query takes a SparkSession and a directory of Parquet tables, and reports on all of its input rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    when,
)

from halfstar.llm.compression_bands import assess_quality
from halfstar.llm.curriculum import TrainingMix, assign_schedules_round_robin, plan_mix
from halfstar.llm.decontamination import find_contamination
from halfstar.llm.expressions import text_or_empty
from halfstar.llm.hard_negatives import mine_hard_negatives
from halfstar.llm.identifiers import IDENTIFIER_KINDS
from halfstar.llm.jaccard_join import near_duplicates
from halfstar.llm.language_id import fit_languages, identify_languages
from halfstar.llm.line_dedup import dedup_lines
from halfstar.llm.lm_scoring import score_documents, train_language_model
from halfstar.llm.multi_index import build_multi_index, search
from halfstar.llm.quotations import build_conversations
from halfstar.llm.resharding import (
    plan_resharding,
    rewrite_shards,
    stored_size,
    write_in_order,
)
from halfstar.llm.sanitization import revealing_terms, sanitize
from halfstar.llm.token_alignment import (
    COUNT_COLUMNS,
    align_tokens,
    count_links,
    with_link_support,
)
from halfstar.llm.tokenizer_files import read_tokenizer
from halfstar.sources.scratch import materialize, scratch_folder, tidy
from halfstar.sources.tables import table_path

# Decreasing, constant and increasing schedules, with overall weights of 5, 2 and 1.
SCHEDULES = ((7, 5, 3), (2, 2, 2), (0.25, 0.75, 2.25))
N_SHARDS = 16


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang`` and ``source``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def mine_default_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine ten hard negatives for each of five positives, using 1% of ids as anchors."""
    return mine_hard_negatives(embeddings, col("vec_id") % 100 == 0)


@tidy
def standard_mix(docs: DataFrame) -> TrainingMix:
    """Plan a training mix of 1.5x the corpus using ``SCHEDULES``, with at most two epochs per document."""
    return plan_mix(
        docs, assign_schedules_round_robin(docs, SCHEDULES), volume=1.5, max_epochs=2
    )


def new_shard_folder(spark: SparkSession) -> str:
    """Return a new shard output path in the shared scratch directory."""
    return f"{scratch_folder(spark, 'corpus')}/shards"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's line counts and a hash of its remaining text."""
    deduplicated = dedup_lines(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


@tidy
def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on six of seven folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the standard mix."""
    documents = standard_mix(read_documents(spark, data_dir)).documents
    return documents.select(
        "doc_id", "size", "source_size", "target", "taken", "first_position"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into components, using 5-word shingles and a 0.8 Jaccard threshold."""
    components = near_duplicates(read_documents(spark, data_dir))
    return components.select("doc_id", "n_shingles", "component_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    return assess_quality(read_documents(spark, data_dir))


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build conversation turns from ``messages`` (``message_id``, ``sent_at``, ``role``, ``text``)."""
    return build_conversations(spark.read.parquet(table_path(data_dir, "messages")))


@tidy
def resharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard from one shard per source to ``N_SHARDS`` of equal size and return the document manifest."""
    plan = plan_resharding(read_documents(spark, data_dir), "source", [1] * N_SHARDS)
    manifest = rewrite_shards(plan, new_shard_folder(spark)).select(
        "doc_id",
        stored_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
    )
    manifest = write_in_order(materialize(manifest), "doc_id", new_shard_folder(spark))
    return manifest.withColumn("grown_shard", lit(None).cast("int"))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs where the document contains the item."""
    docs = read_documents(spark, data_dir)
    items = read_benchmark(spark, data_dir)
    return find_contamination(docs, items).drop("doc")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on two of three folds."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(1, of=3)
    model = fit_languages(docs.filter(~is_held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
        "language.distance",
        "language.rejected",
    )


@tidy
def pii_sanitization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document and a hash of the sanitized text."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_documents(spark, data_dir)
    kinds = [kind.name for kind in IDENTIFIER_KINDS]
    return sanitize(docs, revealing_terms(docs)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
        sha2("text", 256).alias("sanitized_sha256"),
    )


@tidy
def token_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report how frequent its links are."""
    byte_bpe, piece_bpe = (
        read_tokenizer(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    aligned = align_tokens(
        read_documents(spark, data_dir), byte_bpe, piece_bpe, fields=["groups"]
    )
    digest = when(col("n_groups") > 0, sha2("groups", 256)).otherwise("")
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"))
    with_support = with_link_support(aligned, count_links(aligned))
    return with_support.select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


@tidy
def nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the approximate top 20 by inner product, using 5% of ids as queries."""
    embeddings = read_embeddings(spark, data_dir)
    return search(
        build_multi_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` maps to ``fold``. Null ids belong to no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % of == fold, lit(False))
