"""Pipeline that turns raw documents into training shards.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return rows of ``documents``; the last adds each row's training ``position``, ``shard`` and
``slot``, replacing any existing columns with those names. All other extra columns are passed
through, regardless of name. Every stage processes the full text without truncation and accepts
an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from halfstar.llm.curriculum import order_for_training
from halfstar.llm.decontamination import find_contamination, remove_contaminated_docs
from halfstar.llm.jaccard_join import near_duplicates, without_near_duplicates
from halfstar.llm.language_id import fit_languages, identify_languages
from halfstar.llm.ordering import with_stored_position
from halfstar.llm.queries import (
    N_SHARDS,
    new_shard_folder,
    read_benchmark,
    read_documents,
    standard_mix,
)
from halfstar.llm.resharding import plan_resharding, write_in_order
from halfstar.sources.scratch import materialize, release, tidy


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no language in the corpus or contain no letters.

    Rows with a null ``lang`` are excluded from fitting but still classified. Duplicates are kept.
    """
    texts = docs.select("text", struct("*").alias("whole"))
    classified_df = identify_languages(texts, fit_languages(docs))
    return classified_df.filter(~col("language.rejected")).select("whole.*")


@tidy
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each near-duplicate group.

    Identical rows also count as duplicates. Texts with no words never match and are all kept.
    """
    return without_near_duplicates(docs, near_duplicates(docs))


@tidy
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a distinctive benchmark item. Null, empty and duplicate rows are kept."""
    return remove_contaminated_docs(
        docs, find_contamination(docs, read_benchmark(spark, sf_dir))
    )


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, and sort them for training.

    Texts with no words are dropped. A null source is treated as a separate source.
    """
    return order_for_training(docs, standard_mix(docs))


@tidy
def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including nulls and duplicates, to equal-sized shards in training order.

    ``position`` is the row's index in the sorted output of the mixing stage. Positions are striped
    across the initial shards and slots follow position order, so every shard spans the whole
    curriculum and readers that consume one shard each stay in sync.
    """
    indexed_df = with_stored_position(docs, "position")
    plan = plan_resharding(
        indexed_df, pmod(xxhash64("position"), lit(N_SHARDS)), [1] * N_SHARDS
    )
    return write_in_order(plan.rows, "position", new_shard_folder(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("resharding", write_shards),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return docs
