"""Five-stage pipeline that builds a training corpus from raw documents.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the
labelled documents and the benchmark. All stages except mixing preserve the input columns, and only
PII sanitisation modifies the text. Null and empty texts are never flagged as toxic or contaminated;
they count as near-duplicates of each other, so one is retained. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct, when

from nightporter.llm import queries
from nightporter.llm.decontamination import find_contamination
from nightporter.llm.sanitisation import Sanitiser
from nightporter.llm.simhash import drop_near_duplicates
from nightporter.sources.scratch import materialize


def _pack_documents(docs_df: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in a ``document`` struct to avoid column name collisions."""
    return docs_df.select(
        "text", struct("*").withField("text", lit("")).alias("document")
    )


def _unpack_documents(packed_df: DataFrame) -> DataFrame:
    document = col("document").withField("text", col("text"))
    return packed_df.select(document.alias("document")).select("document.*")


def drop_toxic(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    scored_df = queries.train_toxicity_model(spark, sf_dir).score(
        _pack_documents(docs_df)
    )
    return _unpack_documents(
        scored_df.filter(col("score") < queries.TOXICITY_THRESHOLD)
    )


def deduplicate(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs_df, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item, as the surrounding text often leaks the answer."""
    checked_df = find_contamination(
        _pack_documents(docs_df), queries.read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_documents(checked_df.filter("n_hit = 0"))


def sanitise(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and terms that reveal it, updating ``n_chars`` where the text changes."""
    sanitised_df = Sanitiser().sanitise(_pack_documents(docs_df))
    n_chars = when(size("spans") > 0, length("sanitised")).otherwise(
        col("document.n_chars")
    )
    document = col("document").withField("n_chars", n_chars)
    return _unpack_documents(
        sanitised_df.select(col("sanitised").alias("text"), document.alias("document"))
    )


def mix(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target domain and source weights."""
    return (
        queries.fit_balanced_mixture(docs_df, sf_dir)
        .sample(docs_df)
        .drop("posterior", "copies")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii", sanitise),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs_df = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, sf_dir))
    return docs_df
