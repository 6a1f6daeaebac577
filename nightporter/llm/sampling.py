"""Size-limited stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from nightporter.operators.joins import skew_join
from nightporter.sources.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum ``texts`` and ``bytes`` per label. Exceeding the ``labels`` count is an error."""

    texts: int
    bytes: int
    labels: int = 64


def _take_lowest_digests(
    candidates: DataFrame, limits: SampleLimits, n_total: int
) -> pa.Table:
    """Collect the rows with the lowest digests, up to the limits, and add a sample ``weight``."""
    lowest = candidates.orderBy("digest").limit(limits.texts).toArrow()
    sample = lowest.filter(np.cumsum(lowest["bytes"], dtype=np.int64) <= limits.bytes)
    return sample.append_column("weight", [np.full(len(sample), n_total) / len(sample)])


def sample_labelled_texts(
    documents: DataFrame,
    label_col: str,
    limits: SampleLimits,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Sample distinct (``label``, ``text``) pairs, with the inverse sampling rate as ``weight``.

    ``label_col`` is read from ``labels`` (joined on ``doc_id``) if given, otherwise from
    ``documents``. Rows with a null label or empty text are dropped. Texts are selected in hash
    order, so the sample is independent of partitioning. All are selected if they fit the limits.
    """
    digest = xxhash64("text").alias("digest")
    meta_cols = [digest, octet_length("text").alias("bytes")]
    if labels is None:
        candidates = documents.select(col(label_col).alias("label"), *meta_cols)
    else:
        doc_labels = labels.select("doc_id", col(label_col).alias("label")).distinct()
        candidates = skew_join(
            documents.select("doc_id", *meta_cols), doc_labels, ["doc_id"]
        ).drop("doc_id")
    is_eligible = col("label").isNotNull() & col("bytes").between(1, limits.bytes)
    candidates = materialize(candidates.filter(is_eligible).distinct())

    counts = candidates.groupBy("label").count().take(limits.labels + 1)
    if len(counts) > limits.labels:
        raise ValueError(f"{label_col} has more than {limits.labels} values")
    strata = [
        _take_lowest_digests(candidates.filter(col("label") == value), limits, n)
        for value, n in counts
    ]
    sample = pa.concat_tables(strata or [_take_lowest_digests(candidates, limits, 0)])
    sample = documents.sparkSession.createDataFrame(sample)
    texts = documents.select(digest, "text").join(broadcast(sample), "digest")
    return materialize(texts.select("label", "text", "weight").distinct())
