"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.storage import stored

FOLDS = 3
HELD_OUT_FOLD = 1
#: A sample is read in this many groups.
SHARDS = 16


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """Store ``text, label, shard`` of at most ``max_rows`` training documents, chosen by a hash of their id.

    Labels other than 0 and 1, and those of held-out documents, are not used.
    Of repeated labels for one document the smallest counts.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & ~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
        .groupBy("doc_id").agg(F.min(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(SHARDS)).cast("int")
    return stored(texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", F.col("label").cast("int"), shard.alias("shard")), "labelled")
