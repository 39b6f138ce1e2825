"""Ready-to-run corpus queries. Each takes a SparkSession and a directory of ``<table>.parquet`` datasets.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartulary.llm.decontamination import detect_contamination
from cartulary.llm.exact_dedup import find_exact_duplicates
from cartulary.llm.extraction import extract_main_text, fit_extractor
from cartulary.llm.jaccard import JaccardJoin
from cartulary.llm.language import fit_language_model, identify_languages
from cartulary.llm.licenses import scan_licenses
from cartulary.llm.packing import pack_sequences
from cartulary.llm.sharding import write_shards
from cartulary.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from cartulary.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from cartulary.llm.url_filter import classify_urls
from cartulary.session import configure, new_work_dir

SEQUENCE_TOKENS = 2048
TOKENIZER_FILENAME = "word_bpe_49k.json"
# Hold out a third of the documents from training to evaluate model accuracy.
HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 3 <=> 1"
# Notice phrases whose counts and positions appear in the licence report.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")
URL_RULES_SQL = """VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
    ('allow', 'org', '/fr/') AS rules(action, host, path)"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language model on the training split, then label every document and its spans."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", F.expr(HOLDOUT_CONDITION)
    )
    return identify_languages(
        docs,
        fit_language_model(docs.where("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the largest id in each group."""
    return find_exact_duplicates(
        table(spark, data_dir, "documents"), keep="largest"
    ).drop("row_key")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the training sequence, offset and token id checksum for each piece of each document."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), SEQUENCE_TOKENS
    )
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return build_packing_plan(table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items, edit distances and positions."""
    flagged_df = detect_contamination(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "benchmark"),
        keep=["doc_id"],
    )
    summary_exprs = "size(leaks) AS n_items", "array_min(leaks.edits) AS edits"
    return flagged_df.selectExpr("doc_id", "contaminated", *summary_exprs, "leaks")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model, excluding the holdout labels."""
    return fit_toxicity_model(
        table(spark, data_dir, "documents"),
        table(spark, data_dir, "labels").where(f"NOT ({HOLDOUT_CONDITION})"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = table(spark, data_dir, "documents").withColumn(
        "held_out", F.expr(HOLDOUT_CONDITION)
    )
    return score_toxicity(
        docs, train_toxicity_model(spark, data_dir), keep=["doc_id", "held_out"]
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using Jaccard similarity >= 0.8 on five-word shingles."""
    return JaccardJoin(table(spark, data_dir, "documents")).components()


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licences, restriction score and ``BASE_PHRASES`` match positions."""
    scanned_df = scan_licenses(table(spark, data_dir, "documents"), keep=["doc_id"])
    return scanned_df.withColumn(
        "base", F.filter("notices", lambda notice: notice.phrase.isin(*BASE_PHRASES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
        "expressions",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL and aliases."""
    return classify_urls(table(spark, data_dir, "pages"), spark.sql(URL_RULES_SQL))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards to the shared work directory and return each document's shard assignment."""
    sharded_df = write_shards(table(spark, data_dir, "documents"), new_work_dir(spark))
    checksum_expr = "crc32(binary(coalesce(text, ''))) AS text_crc32"
    return sharded_df.selectExpr(
        "doc_id",
        "shard",
        "length(shard) - 1 AS depth",
        "n_bytes",
        "shard_bytes",
        checksum_expr,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_extractor(pages), keep=["page_id", "url"])
