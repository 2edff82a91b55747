"""Draw a bounded sample of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from barloom.llm.columns import column, sanitize_text
from barloom.operators.distribution import broadcast_if_small

_LABEL_ROW_BYTES = 64


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    max_labels: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return at most ``max_labels`` rows of ``doc_id``, ``label`` and ``text``, sampled by a hash of the id.

    Labels other than 0 and 1, and labels without an id or a matching document, are dropped. Labels are
    deduplicated, and a document with both labels appears once for each. If several texts share an id, the
    lexicographic maximum is used. Only sampled texts are shuffled, provided the sampled labels can be broadcast.
    """
    sampled_labels = (
        labels.where(
            column(doc_id).isNotNull() & column(label).try_cast("double").isin(0, 1)
        )
        .select(
            column(doc_id).alias("doc_id"), column(label).cast("int").alias("label")
        )
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id", "label")
        .limit(max_labels)
    )
    return (
        docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
        .join(
            broadcast_if_small(sampled_labels, max_labels, _LABEL_ROW_BYTES), "doc_id"
        )
        .groupBy("doc_id", "label")
        .agg(F.max(sanitize_text("text")).alias("text"))
    )
