"""Document quality classifier that uses attention pooling over all of a document's passages."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from tallyrank.llm.attention import GatedAttention, fit_attention
from tallyrank.llm.batches import MEGABYTE, map_text_batches, iter_batch_slices
from tallyrank.llm.columns import sanitize_text
from tallyrank.llm.passages import Bags, extract_passage_features

# Beyond this many decimal places, a score may depend on the other texts in its batch.
_DECIMALS = 9


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 8000,
    max_bytes: int = 32 * MEGABYTE,
    seed: int = 0,
) -> GatedAttention | None:
    """Train a text-only classifier on the 0/1 ``label_col``, or return None if no document is labelled.

    Training uses a deterministic sample of untruncated, labelled documents, capped at
    ``max_documents`` and ``max_bytes`` of total text. A single task fits the model and returns only
    the weights.

    Null labels and null ids are dropped. Multiple labels for the same id are averaged. If an id has
    multiple texts, only one is used.
    """

    def fit(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("doc_id")
        texts = sample["text"].combine_chunks()
        bags = Bags.concatenate(
            [
                extract_passage_features(texts[chunk])
                for chunk in iter_batch_slices(texts, MEGABYTE)
            ]
        )
        model = fit_attention(bags, sample["label"].to_numpy(), seed)
        return pa.table({"network": [model.to_bytes()]})

    sample = sample_training_data(
        docs, labels, label_col, max_documents, max_bytes, seed
    )
    model_rows = sample.groupBy().applyInArrow(fit, "network binary").collect()
    return GatedAttention.from_bytes(model_rows[0].network) if model_rows else None


def with_scores(docs: DataFrame, model: GatedAttention | None) -> DataFrame:
    """Add or replace the ``score`` column with the predicted probability of label 1.

    A null or empty text is scored as one empty passage. Identical texts get identical scores,
    duplicate rows are preserved, and empty input returns no rows. If ``model`` is None, every
    document scores 1. No shuffle is required.
    """
    if model is None:
        return docs.withColumn("score", lit(1.0))

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.round(model.forward(extract_passage_features(texts)).scores, _DECIMALS)
        )

    return docs.withColumn("score", map_text_batches(score, "double", MEGABYTE))


def sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Sample training rows for ``train_classifier``, broadcasting only the sampled ids and labels."""
    sample_order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(avg(label_col).alias("label"))
        .dropna()
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_documents)
    )
    return (
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .filter(octet_length("text") <= max_bytes)
        .withColumn(
            "bytes", F.sum(octet_length("text")).over(Window.orderBy(*sample_order))
        )
        .filter(col("bytes") <= max_bytes)
        .select("doc_id", "text", "label")
    )
