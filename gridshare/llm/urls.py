"""Which web addresses to keep: a list of rules, and a model for the rest.

A rule blocks or allows a host with its subdomains below a path.  Addresses that a
rule judges are also the labels from which gradient-boosted trees learn; the trees
then judge all others by how the address looks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridshare.llm.common import ascii_lower, stored
from gridshare.sources.tables import read_table

BLOCK, ALLOW = "block", "allow"


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = [Rule("net", "/", BLOCK), Rule("example.net", "/en/", ALLOW),
         Rule("example.com", "/de/", BLOCK), Rule("org", "/fr/", ALLOW)]

PER_VERDICT = 20_000   # about so many labelled addresses of either verdict train the trees
TREES, DEPTH = 20, 4
COMMON = 1 / 500       # share of the labelled addresses from which a host ending has statistics
PRIOR = 20             # addresses of average verdict added to every host ending
ENDINGS = (1, 2)       # host endings by their number of labels
LEXICAL = ["length", "host_length", "host_labels", "path_depth", "digit_ratio", "entropy",
           "parameters"]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    in lower case; empty without ``://`` and for NULL."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching(host: Column, path: Column, rules: list[Rule], give: str) -> Column:
    """``give`` (name or verdict) of the longest rule that fits, else NULL.

    A rule fits its host and all subdomains where the path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = (host == rule.host) | host.endswith(f".{rule.host}")
        found = F.when(fits & path.startswith(rule.path), F.lit(getattr(rule, give))) \
                 .otherwise(found)
    return found


def entropy(text: Column) -> Column:
    """Bits per character; 0 for the empty text."""
    length = F.char_length(text)
    start = F.struct(F.lit("").alias("char"), F.lit(0).alias("run"), F.lit(0.0).alias("sum"))

    def weight(run: Column) -> Column:
        return F.when(run > 0, run * F.log2(run)).otherwise(0.0)

    def step(state: Column, char: Column) -> Column:
        same = char == state["char"]
        return F.struct(char.alias("char"),
                        F.when(same, state["run"] + 1).otherwise(1).alias("run"),
                        F.when(same, state["sum"]).otherwise(state["sum"] + weight(state["run"]))
                        .alias("sum"))

    runs = F.aggregate(F.array_sort(F.split(text, "")), start, step,
                       lambda s: s["sum"] + weight(s["run"]))
    return F.when(length > 0, F.log2(length) - runs / length).otherwise(0.0)


def ending(host: Column, labels: int) -> Column:
    return F.substring_index(host, ".", -labels)


def with_traits(urls: DataFrame) -> DataFrame:
    """Add the lexical traits of ``url`` to rows that have its ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    length = F.char_length(url)
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    traits = {
        "length": length, "host_length": F.char_length("host"),
        "host_labels": F.size(F.split("host", r"\.")),
        "path_depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "entropy": entropy(url),
        "parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != ""))}
    return urls.withColumns({k: v.cast("double") for k, v in traits.items()})


class UrlModel(NamedTuple):
    """Statistics of common host endings, the average verdict, and the trees."""

    endings: dict[int, DataFrame]
    average: float
    trees: PipelineModel | None

    def prepared(self, urls: DataFrame) -> DataFrame:
        """The model's inputs: lexical traits and what each host ending is like."""
        rows = with_traits(urls)
        for n, known in self.endings.items():
            rows = (rows.withColumn(f"ending_{n}", ending(F.col("host"), n))
                    .join(F.broadcast(known), f"ending_{n}", "left")
                    .fillna({f"blocked_{n}": self.average, f"share_{n}": 0.0}))
        return rows


def ending_statistics(labelled: DataFrame, labels: int, total: int, average: float) -> DataFrame:
    """(ending, blocked, share) of host endings with at least COMMON of all labelled
    addresses, so never more than 1 / COMMON rows; others count as average."""
    n = F.count(F.lit(1))
    return (labelled.groupBy(ending(F.col("host"), labels).alias(f"ending_{labels}"))
            .agg(((F.sum("label") + PRIOR * average) / (n + PRIOR)).alias(f"blocked_{labels}"),
                 (n / total).alias(f"share_{labels}"))
            .filter(F.col(f"share_{labels}") >= COMMON))


def fit_urls(judged: DataFrame, per_verdict: int = PER_VERDICT, seed: int = 42) -> UrlModel:
    """Learn from rows with url, host, path and verdict (block, allow or NULL).

    The statistics of host endings count every labelled address; the trees see a
    sample of about ``per_verdict`` of either verdict, drawn by a hash of the
    address.  Without both verdicts there is nothing to tell apart and no trees."""
    labelled = (judged.filter("verdict is not null")
                .select("url", "host", "path", (F.col("verdict") == BLOCK).cast("double")
                        .alias("label")))
    total, blocked = labelled.agg(F.count("*"), F.sum("label")).first()
    if not blocked or blocked == total:
        return UrlModel({}, 0.0, None)
    average = blocked / total
    endings = {n: stored(ending_statistics(labelled, n, total, average), "url-endings")
               for n in ENDINGS}
    model = UrlModel(endings, average, None)
    chance = F.when(F.col("label") == 1, per_verdict / blocked).otherwise(
        per_verdict / (total - blocked))
    draw = F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1_000_000)) / 1_000_000
    columns = [*LEXICAL, *[f"{c}_{n}" for n in ENDINGS for c in ("blocked", "share")]]
    sample = stored(model.prepared(labelled.filter(draw < chance)).select("label", *columns)
                    .repartition(4).sortWithinPartitions(*columns), "url-sample")
    trees = Pipeline(stages=[
        VectorAssembler(inputCols=columns, outputCol="traits"),
        GBTClassifier(featuresCol="traits", maxIter=TREES, maxDepth=DEPTH, seed=seed)])
    return model._replace(trees=trees.fit(sample))


def judge_urls(pages: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rule`` is the longest rule that fits, or NULL; then the trees decide.  If the
    rules give no labels of both kinds, addresses without a rule are allowed.  A
    NULL or malformed url has an empty host and path and is judged like any other;
    repeated rows stay, and other columns are not looked at."""
    host, path = F.col("host"), F.col("path")
    judged = (pages.select("page_id", "url", host_of(F.col("url")).alias("host"),
                           path_of(F.col("url")).alias("path"))
              .withColumns({"rule": matching(host, path, rules, "name"),
                            "verdict": matching(host, path, rules, "verdict")}))
    model = fit_urls(judged)
    wanted = ["page_id", "host", "path", "rule"]
    if model.trees is None:
        return judged.select(*wanted, F.coalesce("verdict", F.lit(ALLOW)).alias("verdict"))
    learned = F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)
    return model.trees.transform(model.prepared(judged)).select(
        *wanted, F.coalesce("verdict", learned).alias("verdict"))


def run_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's address judged by the standing rules and the model."""
    return judge_urls(read_table(spark, data_dir, "pages"))
