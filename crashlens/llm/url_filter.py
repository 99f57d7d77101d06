"""Allow or block web pages by rules on their address, and by its form where no rule fits.

Gradient-boosted trees learn from labelled addresses: length, depth, share of digits, entropy, number
of parameters, and how often addresses of the same host suffix are blocked. Everything runs as
DataFrame and SQL functions and Spark's own trees.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.tables import stored

ALLOW, BLOCK = "allow", "block"
#: A suffix counts as seen this many more times, half of them blocked.
PRIOR = 10.0
_PARTS = "://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment, A-Z lower-cased; else empty."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules that fits, such as ``example.com/en/``; NULL if none does.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """

    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    by_length = sorted(rules, key=len, reverse=True)
    return F.coalesce(*[F.when(fits(rule), F.lit(rule)) for rule in by_length], F.lit(None).cast("string"))


def entropy(text: Column) -> Column:
    """Bits of information per character; 0 for an empty text."""
    start = F.struct(F.lit("").alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("sum"))

    def weight(run: Column) -> Column:
        return F.when(run > 0, run * F.log2(run)).otherwise(0.0)

    def add(done: Column, char: Column) -> Column:
        same = done["last"] == char
        run, total = F.when(same, done["run"] + 1).otherwise(1), F.when(same, done["sum"]).otherwise(done["sum"] + weight(done["run"]))
        return F.struct(char.alias("last"), run.alias("run"), total.alias("sum"))

    runs = F.aggregate(F.sort_array(F.split(text, "")), start, add, lambda done: done["sum"] + weight(done["run"]))
    return F.when(F.length(text) > 0, F.log2(F.length(text)) - runs / F.length(text)).otherwise(0.0)


def _with_features(rows: DataFrame) -> DataFrame:
    """Add the lexical features of ``url``, and its host ``suffix``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = host_of(url), path_of(url)
    features = {
        "url_length": F.length(url), "host_length": F.length(host), "labels": F.regexp_count(host, F.lit(r"\.")), "depth": F.regexp_count(path, F.lit("/[^/]")),
        "digits": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), F.length(url)), F.lit(0.0)),
        "entropy": entropy(url), "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")),
    }
    return rows.select("*", F.substring_index(host, ".", -1).alias("suffix"), *[c.cast("double").alias(name) for name, c in features.items()])


_FEATURES = ["url_length", "host_length", "labels", "depth", "digits", "entropy", "parameters", "suffix_blocked"]


class UrlModel:
    """Trees over lexical features, and the statistics of labelled host suffixes."""

    def __init__(self, suffixes: DataFrame | None, trees, blocked_share: float):
        self.suffixes, self.trees, self.blocked_share = suffixes, trees, blocked_share

    @classmethod
    def fit(cls, labelled: DataFrame, max_labelled: int = 20_000, rounds: int = 20) -> UrlModel:
        """Learn from ``url`` and ``blocked`` (boolean).

        Suffix statistics cover all labelled addresses. The trees are grown on about ``max_labelled``
        distinct ones at most, chosen by a hash. Blocked and allowed addresses weigh the same in sum, as
        the share of either in a list says nothing about other addresses.
        """
        known = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").groupBy("url").agg(F.max("blocked").cast("double").alias("label"))
        known = stored(_with_features(known), "labelled-urls")
        n, share = known.agg(F.count("*"), F.coalesce(F.avg("label"), F.lit(0.0))).first()
        if share in (0.0, 1.0):
            return cls(None, None, share)
        weighted = known.withColumn("weight", F.when(F.col("label") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
        blocked = (F.sum(F.col("weight") * F.col("label")) + PRIOR / 2) / (F.sum("weight") + PRIOR)
        model = cls(stored(weighted.groupBy("suffix").agg(blocked.alias("suffix_blocked")), "url-suffixes"), None, share)
        draw = F.pmod(F.xxhash64("url"), F.lit(1 << 30)) / F.lit(float(1 << 30))
        sample = stored(model._vectors(weighted.where(draw < max_labelled / n)).select("features", "label", "weight"), "url-sample")
        model.trees = GBTClassifier(maxIter=rounds, maxDepth=4, seed=1, weightCol="weight").fit(sample)
        return model

    def _vectors(self, rows: DataFrame) -> DataFrame:
        rows = rows.join(self.suffixes, "suffix", "left").fillna({"suffix_blocked": 0.5})
        return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``blocked_probability`` to rows with a ``url``."""
        if self.trees is None:
            return rows.withColumn("blocked_probability", F.lit(self.blocked_share))
        judged = self.trees.transform(self._vectors(_with_features(rows)))
        return judged.select(*rows.columns, vector_to_array("probability")[1].alias("blocked_probability"))


def judge_urls(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, block_from: float = 0.8, **settings: int) -> DataFrame:
    """Judge the address of each page.

    ``rules`` maps rules (see ``fitting_rule``) to ``allow`` or ``block``; each adds a comparison per page. Where none
    fits, the trees decide: from a probability of ``block_from`` on, the page is blocked. They learn from ``labelled`` (``url``, ``blocked``), by default from the
    pages that a rule judges; ``settings`` goes to ``UrlModel.fit``. Returns one row per row of
    ``pages``: ``row`` (all its columns), ``host``, ``path``, ``rule``, ``verdict`` and
    ``blocked_probability`` (that of the trees, also where a rule decides). A null url has an empty host and
    path. If all labels agree, so do the verdicts; without labels pages are allowed. An empty table gives no rows.
    """
    rows = pages.select(F.struct(*[pages[f"`{c}`"] for c in pages.columns]).alias("row"), pages["url"])
    rows = rows.select("*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), list(rules)))
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item]) if rules else F.create_map().cast("map<string,string>")
    by_rule = F.try_element_at(verdicts, F.coalesce("rule", F.lit("")))
    if labelled is None:
        labelled = rows.where("rule IS NOT NULL").select("url", (by_rule == BLOCK).alias("blocked"))
    judged = UrlModel.fit(labelled, **settings).predict(rows)
    by_trees = F.when(F.col("blocked_probability") >= block_from, BLOCK).otherwise(ALLOW)
    return judged.select("row", "host", "path", "rule", F.coalesce(by_rule, by_trees).alias("verdict"), "blocked_probability")


def keep_allowed(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None, **settings: float) -> DataFrame:
    """The pages that ``judge_urls`` allows, with all their columns."""
    return judge_urls(pages, rules, labelled, **settings).where(F.col("verdict") == ALLOW).select("row.*")
