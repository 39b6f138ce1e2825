"""Training corpus pipeline: toxicity filtering, deduplication, decontamination and sequence packing.

Each stage takes a session, the previous stage's output and the directory of the corpus tables. Every stage
except the last preserves the input columns and returns an empty result for empty input. Null text is treated
as empty. Rows are keyed by id and text together, so a null or non-unique ``doc_id`` neither lets a duplicate
through nor causes a distinct text to be dropped. The deduplication stages keep one of any identical rows.
"""

from pyspark.sql import DataFrame, SparkSession

from cartulary.llm.batches import row_key, stored
from cartulary.llm.decontamination import detect_contamination
from cartulary.llm.exact_dedup import find_exact_duplicates
from cartulary.llm.jaccard import JaccardJoin
from cartulary.llm.queries import build_packing_plan, table, train_toxicity_model
from cartulary.llm.toxicity import score_toxicity
from cartulary.operators.primitives.frames import filter_by_keys


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the model classifies as toxic."""
    scored = score_toxicity(
        _alias_passthrough_columns(docs), train_toxicity_model(spark, sf_dir)
    )
    return _restore_original_columns(scored.where("predicted = 0"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring ASCII case, and keep a single row with the largest id per group."""
    return _keep_group_representatives(
        docs, find_exact_duplicates(docs, keep="largest").where("group_size > 1")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts with no words are never grouped."""
    return _keep_group_representatives(docs, JaccardJoin(docs).duplicates())


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    flagged = detect_contamination(
        _alias_passthrough_columns(docs), table(spark, sf_dir, "benchmark")
    )
    return _restore_original_columns(flagged.where("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token chunks of all documents into training sequences."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared storage and reading it back."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _keep_group_representatives(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``duplicates``, plus one row per key flagged as ``kept``."""
    duplicates = stored(duplicates.select("row_key", "kept"))
    keyed_docs = docs.select("*", row_key()).toDF(
        *_alias_passthrough_columns(docs).columns, "row_key"
    )
    representatives = filter_by_keys(
        keyed_docs, duplicates.where("kept").select("row_key")
    ).dropDuplicates(["row_key"])
    return _restore_original_columns(
        filter_by_keys(
            keyed_docs, duplicates.select("row_key"), "left_anti"
        ).unionByName(representatives),
        docs,
    )


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias every column except ``text`` to avoid name collisions with columns that an operator adds."""
    return docs.toDF(
        *(
            name if name == "text" else f"own{position}"
            for position, name in enumerate(docs.columns)
        )
    )


def _restore_original_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*df.columns[: len(docs.columns)]).toDF(*docs.columns)
