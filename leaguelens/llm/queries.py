"""Named queries over the corpus tables: each reads whole Parquet tables from a folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm import content, divergence, leaks, mixing, neighbours, quality, repeats, secrets, shingle_join, toxicity, urls, warc
from leaguelens.session import new_workspace

URL_RULES = (
    urls.Rule("allow", "org", "/"), urls.Rule("block", "example.org", "/es/"), urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"), urls.Rule("block", "com", "/de/"),
)
TOXIC_FROM, GOOD_FROM = 0.7, 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return content.extract_text(_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether it is taken as toxic."""
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those of the known patterns."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != "format")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or nearly."""
    return leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by the similarity of their word shingles."""
    return shingle_join.link_documents(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder and report each record as read back."""
    archives = new_workspace(spark, "warc")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    records = warc.read_archives(spark, archives).where("last")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by its form."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is taken as good."""
    scored = quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the words that set each apart."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long strings that occurred before."""
    return repeats.remove_repeats(_table(spark, folder, "documents"))
