"""Judging URLs by host and path rules, and by gradient-boosted trees where no rule fits."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.llm.tables import without
from tabscore.session import reliable_checkpoint

#: Labelled URLs the trees are fitted on, at most.
TRAINING_ROWS = 20_000

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "entropy",
            "parameters", "suffix_rate", "suffix_share"]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII lower case) and ``path`` of ``url``; both are empty if it is null or has no ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    return (pages.withColumn("host", F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER))
            .withColumn("path", F.regexp_extract(url, _URL, 2)))


def longest_rule(rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, and its verdict; null if none does.

    A rule fits its host and all subdomains, if the path starts with the rule's path.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, _, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith("/" + path)
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, rules[rule]).otherwise(verdict)
    return name, verdict


def _lexical(urls: DataFrame) -> DataFrame:
    """Features of the URL's spelling alone."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    letters = F.split(url, "")
    size = F.greatest(F.char_length(url), F.lit(1))
    sorted_letters = F.array_join(F.sort_array(letters), "")
    # runs of the sorted characters are the counts that entropy needs
    runs = F.regexp_extract_all(sorted_letters, F.lit(r"(?s)(.)\1*+"), F.lit(0))
    entropy = F.aggregate(runs, F.lit(0.0), lambda total, run: total - F.char_length(run) / size * F.log2(F.char_length(run) / size))
    return urls.select(
        "*", F.char_length(url).alias("url_length"), F.char_length("host").alias("host_length"),
        F.char_length("path").alias("path_length"),
        (F.char_length("host") - F.char_length(F.translate("host", ".", ""))).alias("host_depth"),
        (F.char_length("path") - F.char_length(F.translate("path", "/", ""))).alias("path_depth"),
        ((F.char_length(url) - F.char_length(F.translate(url, "0123456789", ""))) / size).alias("digit_ratio"),
        entropy.alias("entropy"), F.regexp_count(url, F.lit("[?&][^?&#]")).alias("parameters"),
        F.substring_index("host", ".", -1).alias("suffix"))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None,
               training_rows: int = TRAINING_ROWS, seed: int = 11) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` (``allow`` or ``block``) to every page.

    The longest fitting rule decides. Other URLs are judged by gradient-boosted trees on lexical features: lengths,
    depths, digit ratio, entropy, number of parameters, and how often the host's last label is blocked and seen
    among the training URLs. The trees learn from ``labelled`` (``url``, ``verdict``), by default the pages that a
    rule decides, of which a random ``training_rows`` are used. With one verdict only among these, it holds for
    all; without any, URLs are allowed.

    Null, empty and malformed URLs have an empty host and path and go to the trees. Ids are not read, so they may
    be null or repeated. Columns of the added names are replaced.
    """
    pages = without(pages, "host", "path", "rule", "block_score", "verdict")
    parsed = with_host_and_path(pages)
    rule, verdict = longest_rule(rules)
    ruled = parsed.withColumn("rule", rule).withColumn("_by_rule", verdict)
    if labelled is None:
        known = ruled.where("_by_rule is not null").select("url", "host", "path", F.col("_by_rule").alias("verdict"))
    else:
        known = with_host_and_path(labelled.select("url", "verdict"))
    sample = (known.where("verdict in ('allow', 'block')")
              .orderBy(F.xxhash64("url", F.lit(seed))).limit(training_rows)
              .withColumn("label", (F.col("verdict") == "block").cast("double")))
    sample = reliable_checkpoint(_lexical(sample.select("url", "host", "path", "label")))
    counts = {r["suffix"]: (r["n"], r["blocked"]) for r in
              sample.groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).collect()}
    total, blocked = (sum(c[i] for c in counts.values()) for i in (0, 1))
    if not total or blocked in (0, total):
        score = F.lit(float(blocked > 0))
        return ruled.select(*pages.columns, "host", "path", "rule", score.alias("block_score"),
                            F.coalesce("_by_rule", F.when(score > 0.5, "block").otherwise("allow")).alias("verdict"))
    rate, share = F.lit(blocked / total), F.lit(0.0)
    if counts:
        table = F.create_map(*(F.lit(x) for s, (n, b) in counts.items() for x in (s, (b + 10 * blocked / total) / (n + 10))))
        rate = F.coalesce(F.try_element_at(table, F.col("suffix")), rate)
        seen = F.create_map(*(F.lit(x) for s, (n, _) in counts.items() for x in (s, n / total)))
        share = F.coalesce(F.try_element_at(seen, F.col("suffix")), share)
    suffix = {"suffix_rate": rate, "suffix_share": share}
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=12, maxDepth=4, stepSize=0.3, seed=seed)
    fitted = trees.fit(assembler.transform(sample.withColumns(suffix)).select("_features", "label").coalesce(1))
    fitted.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
    scored = fitted.transform(assembler.transform(_lexical(ruled).withColumns(suffix)))
    score = vector_to_array("_probability")[1]
    return scored.select(*pages.columns, "host", "path", "rule", score.alias("block_score"),
                         F.coalesce("_by_rule", F.when(score > 0.5, "block").otherwise("allow")).alias("verdict"))
