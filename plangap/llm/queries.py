"""Queries that run each operator on a full corpus table with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plangap.llm.decontamination import find_contamination
from plangap.llm.embedding_dedup import group_similar_embeddings
from plangap.llm.language import identify_languages
from plangap.llm.licenses import scan_licenses
from plangap.llm.packing import pack_documents
from plangap.llm.simhash import group_by_simhash
from plangap.llm.token_store import read_token_store, write_token_store
from plangap.llm.toxicity import score_toxicity
from plangap.llm.url_filter import apply_url_rules, build_rule_table
from plangap.sources.parquet import table_path
from plangap.sources.workspace import output_location

TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return a flag for the 25% of documents whose labels are held out to evaluate accuracy."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store and read back each one's position and checksum."""
    store_path = output_location(spark, None, "tokens")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"), store_path, TOKENIZER, end_id=2
    )
    stored = read_token_store(spark, store_path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 2,048-token sequences."""
    return build_packed_layout(read_corpus_table(spark, data_dir, "documents"))


def build_packed_layout(docs: DataFrame) -> DataFrame:
    """Pack documents and return each piece's source span, checksum and placement."""
    packing = pack_documents(docs, TOKENIZER, end_id=1, window=2048)
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.placed("doc_id", "start", "length", checksum, "doc_tokens")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's 10-gram overlap with the benchmark: matched words and items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_sql = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return find_contamination(docs, benchmark, window_words=10).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_sql}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and component id at a maximum Hamming distance of 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_by_simhash(docs, shingle_words=3, max_distance=3).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on its own URL or an alias URL."""
    verdicts = apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), build_rule_table(spark, URL_RULES)
    )
    return verdicts.drop("url")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of the three most common license names."""
    return (
        scan_licenses(read_corpus_table(spark, data_dir, "documents"))
        .withColumn("base", F.expr("filter(detections, found -> found.is_base)"))
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.first_word) AS first_word",
            "array_max(base.first_word) AS last_word",
            "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
            "array_join(sort_array(array_union(base.label, labels)), ',') AS labels",
            "score",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.3 and its language's threshold."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    scored = score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )
    predicted = F.expr("int(score >= 0.3D) AS predicted")
    return scored.select(
        "doc_id", held_out(), "score", predicted, "threshold", "rejected"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions as rejected."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, F.when(~held_out(), F.col("lang")))
    return predictions.select(
        "doc_id", held_out(), "lang_pred", "score", "threshold", "rejected"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vectors within each label at cosine similarity 0.93 and flag the ones to keep."""
    return group_similar_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )
