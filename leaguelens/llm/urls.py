"""URL filter: listed rules first, gradient-boosted trees for everything else."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.storage import prepare, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = (
    "url_length", "host_length", "path_length", "depth", "host_labels", "digit_ratio",
    "hyphens", "entropy", "parameters", "suffix_block_rate", "suffix_log_count",
)


#: Labelled URLs are dealt into this many folds for the suffix statistics of the examples.
SUFFIX_FOLDS = 5


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _longest_rule(rules: Sequence[Rule], host: Column, path: Column, value) -> Column:
    """``value(rule)`` of the longest rule that fits, else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.lit(value(rule))).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    size = F.length(text)

    def add(total: Column, char: Column) -> Column:
        share = (size - F.length(F.replace(text, char, F.lit("")))) / size
        return total - share * F.log2(share)

    chars = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(chars, F.lit(0.0), add)


def _lexical(urls: DataFrame) -> DataFrame:
    """The features that need only the URL itself; expects ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    digits = F.length(url) - F.length(F.regexp_replace(url, "[0-9]", ""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"),
        "depth": F.regexp_count("path", F.lit("/[^/]+")).cast("double"),
        "host_labels": F.regexp_count("host", F.lit(r"[^.]+")).cast("double"),
        "digit_ratio": F.coalesce(F.try_divide(digits, F.length(url)), F.lit(0.0)),
        "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
        "entropy": _entropy(url),
        "parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double"),
        "suffix": F.substring_index("host", ".", -2),
    })


def judge_urls(
    urls: DataFrame, rules: Sequence[Rule], max_fit_urls: int = 20_000, trees: int = 20, seed: int = 17
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, block_score`` for every row of ``urls``.

    The longest rule whose host and path fit decides.  The URLs that rules
    decide are also the labelled examples of a gradient-boosted tree
    classifier over lexical features, which judges all others: ``block`` from
    a probability of one half.  It is fitted on at most ``max_fit_urls``
    examples, chosen by hash; suffix statistics count every labelled URL, but for
    an example only those outside its own fold, so that no label tells itself.  A
    host suffix without labelled URLs has a block rate of one half.

    A NULL URL, or one without ``://``, has an empty host and path and is
    judged by its features.  Repeated rows get equal results.  If the labelled
    URLs do not hold both verdicts, every other URL gets the verdict they
    hold, or ``allow`` if there are none.  Other columns are ignored.
    """
    prepare(urls.sparkSession)
    parts = urls.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    ruled = parts.withColumns({
        "rule": _longest_rule(rules, host, path, lambda r: r.host + r.path),
        "ruled": _longest_rule(rules, host, path, lambda r: r.verdict),
    })
    rows = _lexical(ruled)
    label = (F.col("ruled") == "block").cast("double")
    labelled = rows.where("ruled IS NOT NULL").withColumn("label", label)
    labelled = labelled.withColumn("fold", F.pmod(F.xxhash64("url"), F.lit(SUFFIX_FOLDS)))
    folds = stored(labelled.groupBy("suffix", "fold").agg(F.sum("label").alias("blocked"), F.count("*").alias("seen")), "url-suffixes")
    suffixes = folds.groupBy("suffix").agg(F.sum("blocked").alias("blocked"), F.sum("seen").alias("seen"))
    whole = suffixes.select("suffix", F.col("blocked").alias("all_blocked"), F.col("seen").alias("all_seen"))
    others = folds.join(whole, "suffix").select("suffix", "fold", (F.col("all_blocked") - F.col("blocked")).alias("blocked"), (F.col("all_seen") - F.col("seen")).alias("seen"))
    rows, labelled = _with_suffixes(rows, suffixes, ["suffix"]), _with_suffixes(labelled, others, ["suffix", "fold"])
    sample = stored(
        labelled.select("label", *FEATURES, F.xxhash64("url").alias("order"))
        .orderBy("order", "label", *FEATURES).limit(max_fit_urls),
        "url-examples",
    )
    held = {r.label for r in sample.select("label").distinct().collect()}
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    if len(held) == 2:
        trainer = GBTClassifier(labelCol="label", maxIter=trees, maxDepth=4, stepSize=0.3, seed=seed)
        model = trainer.fit(assembler.transform(sample).select("label", "features"))
        judged = model.transform(assembler.transform(rows))
        score = vector_to_array("probability")[1]
    else:
        judged, score = rows, F.lit(max(held, default=0.0))
    judged = judged.withColumn("block_score", score)
    by_trees = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_trees).alias("verdict"), "block_score")


def _with_suffixes(rows: DataFrame, suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Add the block rate and count of the labelled URLs with the row's host suffix."""
    seen = F.coalesce("seen", F.lit(0))
    return rows.join(suffixes, keys, "left").withColumns({
        "suffix_block_rate": (F.coalesce("blocked", F.lit(0.0)) + 1) / (seen + 2),
        "suffix_log_count": F.log1p(seen),
    })
