"""Queries that run the operators with production parameters. Each takes ``(spark, data_dir)``.

``data_dir`` contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as
``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from nightporter.llm.class_lm import ClassLanguageModel
from nightporter.llm.decontamination import find_contamination
from nightporter.llm.identifiers import IDENTIFIER_KINDS
from nightporter.llm.language_id import LanguageIdentifier
from nightporter.llm.mixing import DomainClassifier, Mixture
from nightporter.llm.quality import QualityRules
from nightporter.llm.repeats import remove_repeats
from nightporter.llm.sanitisation import Sanitiser
from nightporter.llm.simhash import find_near_duplicate_groups
from nightporter.llm.toxicity import ToxicityModel
from nightporter.llm.warc import archive_pages, assemble_captures, get_metadata_field
from nightporter.llm.warc_files import read_files
from nightporter.operators.joins import skew_join
from nightporter.sources.scratch import new_scratch_path

TOXICITY_THRESHOLD = 0.5
# High-quality text is weighted equally across languages. Low-quality text gets a fifth of the
# weight of one language.
DOMAIN_WEIGHTS = {"low_quality": 0.2}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of five. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold).alias("held_out")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 100-byte windows and return per-document counts and a hash of the result."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's word 10-gram overlap with the benchmark and the items matched."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_texts(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a class n-gram model, holding out fold 1."""
    model = ClassLanguageModel.fit(_read_texts(spark, data_dir), held_out=in_fold(1))
    train_size = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score().select(
        "doc_id",
        in_fold(1),
        "n_tokens",
        "n_known",
        train_size,
        "base_score",
        "score",
        "perplexity",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out fold 0 from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = LanguageIdentifier.fit(documents.filter(~in_fold(0))).predict(
        documents
    )
    return predictions.select(
        "doc_id", in_fold(0), "lang_pred", "score", "bits_per_byte"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, nearest-language distances and quality verdict."""
    rules = QualityRules()
    profiles = rules.profiles(read_table(spark, data_dir, "documents"))
    return rules.judge(_read_texts(spark, data_dir), profiles).drop("text")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``data_dir``, holding out fold 0."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(0))
    return ToxicityModel.fit(_read_texts(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences."""
    scored = train_toxicity_model(spark, data_dir).score(_read_texts(spark, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(0), "score", predicted, "offending")


def train_domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a classifier on the labelled documents: a domain per language, plus ``low_quality``."""
    documents = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .dropna()
        .distinct()
    )
    labelled = skew_join(documents.select("doc_id", "lang"), labels, ["doc_id"])
    domain = when(col("quality") == 0, "low_quality").otherwise(col("lang"))
    return DomainClassifier.fit(
        documents, labelled.select("doc_id", domain.alias("domain"))
    )


def fit_balanced_mixture(documents: DataFrame, data_dir: str) -> Mixture:
    """Fit size-preserving sampling rates using ``DOMAIN_WEIGHTS`` and equal source weights."""
    classifier = train_domain_classifier(documents.sparkSession, data_dir)
    return Mixture.fit(documents, classifier, DOMAIN_WEIGHTS, source_weights={})


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posterior and its sampling rate for a balanced corpus."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return fit_balanced_mixture(documents, data_dir).rates(documents).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, identifier span hash and redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    sanitised = Sanitiser().sanitise(_read_texts(spark, data_dir))
    return sanitised.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's capture metadata."""

    def get_page_id(metadata_col: str) -> Column:
        return get_metadata_field(col(metadata_col), "page-id").cast("long")

    files = archive_pages(read_table(spark, data_dir, "pages"), new_scratch_path(spark))
    return assemble_captures(read_files(files, payloads=False)).select(
        get_page_id("metadata").alias("page_id"),
        col("payload.body_bytes").alias("payload_bytes"),
        lower(F.hex("payload.body_sha256")).alias("payload_digest"),
        "response.record_type",
        when(
            col("response.record_type") == "revisit", get_page_id("payload.metadata")
        ).alias("refers_to"),
        "response.target_uri",
        size("requests").alias("n_requests"),
    )
