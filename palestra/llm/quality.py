"""Quality rules learned as a decision list over text statistics.

Sequential covering learns one rule after another.  A rule is a conjunction of thresholds, such as
``symbols_per_word > 0.3 and word_length > 6``: it grows by the condition that best separates poor texts from good
ones, is pruned on rows it has not seen, and takes the texts it rejects out of what later rules learn from.
Each step is one small aggregation over the labelled statistics, so any number of labels can be used.
The finished list is an ordered conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palestra.workspace import checkpoint_root

from .text import WHITE_SPACE, below, let, total, words

#: What rules may test, by the statistics of ``text_statistics``.
FEATURES = {
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "double(n_dup_lines)",
}


def _repeated_words(tokens: Column) -> Column:
    """How many words lie in a three-word window that the text holds twice or more.

    Each window becomes one integer, its hash above its position, so that sorting brings equal windows together.
    """
    size = F.size(tokens)
    bits = F.ceil(F.log2(size + 1)).cast("int")

    def key(_: Column, i: Column) -> Column:
        window = F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2))
        return F.call_function("shiftleft", window, bits) + i

    def places(keys: Column) -> Column:
        same = lambda a, b: F.coalesce(F.call_function("shiftright", a.bitwiseXOR(b), bits) == 0, F.lit(False))
        twice = F.filter(keys, lambda k, i: same(k, F.get(keys, i - 1)) | same(k, F.get(keys, i + 1)))
        return F.sort_array(F.transform(twice, lambda k: k.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), bits) - 1)))

    def covered(starts: Column) -> Column:
        return total(F.transform(starts, lambda p, i: F.least(F.lit(3).cast("bigint"), F.coalesce(F.get(starts, i + 1) - p, F.lit(3).cast("bigint")))))

    keys = F.sort_array(F.transform(F.slice(tokens, 1, size - 2), key))
    return F.when(size < 3, F.lit(0).cast("bigint")).otherwise(let(let(keys, places), covered))


def text_statistics(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, the columns named in ``more`` and the statistics of each whole text; a null or blank text has zeros throughout.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: of ``#*$%&|<>``; ``n_dup_lines``: lines with a word that
    repeat an earlier line; ``n_repeat_words``: words in three-word windows found twice or more; ``n_capitals``: A to Z;
    ``n_marks``: exclamation and question marks.
    """
    text = F.coalesce("text", F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    found = let(words(F.col("text")), lambda w: F.struct(F.size(w).cast("bigint").alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("bigint")
    return docs.select(
        "doc_id",
        *more,
        found.alias("_found"),
        F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("bigint").alias("word_chars"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
        count("[A-Z]").alias("n_capitals"),
        count("[!?]").alias("n_marks"),
    ).select("doc_id", *more, "_found.n_words", "word_chars", "n_symbols", "n_dup_lines", "_found.n_repeat_words", "n_capitals", "n_marks")


def base_failed() -> Column:
    """Too short (under 50 words), or more than half of all words are repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``feature`` above (or else at most) ``limit``."""

    feature: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule], F.lit(True))


def _best_condition(rows: DataFrame, edges: dict[str, list[float]]) -> tuple[float, Condition] | None:
    """The condition with the largest information gain for poor texts, and that gain.  One aggregation: a row per feature and bin."""
    bins = [F.struct(F.lit(f).alias("feature"), below(e, F.expr(FEATURES[f])).alias("bin")) for f, e in edges.items()]
    counts = rows.select("poor", F.explode(F.array(*bins)).alias("b")).groupBy("b.feature", "b.bin").agg(F.sum(F.col("poor").cast("int")).alias("bad"), F.count(F.lit(1)).alias("all"))
    by_feature: dict[str, dict[int, tuple[int, int]]] = {}
    for r in counts.collect():
        by_feature.setdefault(r["feature"], {})[r["bin"]] = (r["bad"], r["all"])
    best = None
    for feature, found in sorted(by_feature.items()):
        bad, every = (sum(v[i] for v in found.values()) for i in (0, 1))
        if not bad:
            return None
        for i, limit in enumerate(edges[feature]):
            low = [sum(v[j] for b, v in found.items() if b <= i) for j in (0, 1)]
            for above, (hit, size) in ((False, low), (True, (bad - low[0], every - low[1]))):
                if hit and size < every:
                    gain = hit * (log2(hit / size) - log2(bad / every))
                    if best is None or gain > best[0]:
                        best = gain, Condition(feature, above, limit)
    return best


def _centred(rows: DataFrame, condition: Condition) -> Condition:
    """The condition with its limit moved halfway between the nearest values that it tells apart."""
    value = F.expr(FEATURES[condition.feature])
    low, high = rows.agg(F.max(F.when(value <= condition.limit, value)), F.min(F.when(value > condition.limit, value))).first()
    return condition if low is None or high is None else Condition(condition.feature, condition.above, (low + high) / 2)


def learn_rules(labelled: DataFrame, most_rules: int = 8, most_conditions: int = 3, precision: float = 0.95, least_hits: int = 5, bins: int = 32) -> list[Rule]:
    """Rules that reject poor texts, in the order learned.

    ``labelled`` has ``doc_id``, the statistics and the boolean ``poor``.  Two thirds of its rows grow the rules and the
    others prune them.  A rule is kept if, on those others, at least the share ``precision`` of the ``least_hits`` or
    more texts that it rejects are poor.  Without labels, or if nothing separates poor texts, the list is empty.
    """
    rows = labelled.where(F.col("poor").isNotNull()).withColumn("_grow", F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0)
    shares = [i / bins for i in range(1, bins)]
    found = rows.agg(*[F.percentile_approx(F.expr(e), shares, 10_000).alias(f) for f, e in FEATURES.items()]).first()
    edges = {f: sorted(set(found[f])) for f in FEATURES if found[f]}
    rules: list[Rule] = []
    while edges and len(rules) < most_rules:
        rule: Rule = ()
        while len(rule) < most_conditions:
            growing = rows.where(F.col("_grow") & holds(rule))
            step = _best_condition(growing, edges)
            if step is None or step[0] <= 1e-9:
                break
            rule = (*rule, _centred(growing, step[1]))
        if not rule:
            break
        heads = [rule[: i + 1] for i in range(len(rule))]
        tests = [f(F.when(holds(h), F.col("poor").cast("int"))).alias(f"{f.__name__}_{i}") for i, h in enumerate(heads) for f in (F.sum, F.count)]
        seen = rows.where(~F.col("_grow")).agg(*tests).first()
        scores = [((seen[f"sum_{i}"] or 0) / max(seen[f"count_{i}"], 1), seen[f"sum_{i}"] or 0, h) for i, h in enumerate(heads)]
        good = [(hits, -len(h), h) for share, hits, h in scores if share >= precision and hits >= least_hits]
        if not good:
            break
        rules.append(max(good, key=lambda g: g[:2])[2])
        rows = rows.where(~holds(rules[-1]))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one ordered conditional: false for the first rule that holds, true if none does."""
    listed = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        listed = listed.when(F.coalesce(holds(rule), F.lit(False)), F.lit(False))
    return listed.otherwise(F.lit(True))


def _rules_for(found: DataFrame, labels: DataFrame, **limits: float) -> list[Rule]:
    """Rules learned from the labelled texts that pass the base rules."""
    marks = labels.select("doc_id", (F.col("quality") == 0).alias("poor"))
    labelled = found.join(marks, "doc_id").checkpoint()  # filtered only now, or the statistics would be computed for the filter too
    return learn_rules(labelled.where(~base_failed()), **limits)


def quality_verdicts(docs: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """The statistics of each text, ``base_failed`` and ``kept``: passed the base rules and the list learned from ``labels``.

    ``labels`` has ``doc_id`` and ``quality`` (0 is poor).  A document labelled twice counts once for each label.
    """
    checkpoint_root(docs.sparkSession)
    found = text_statistics(docs).checkpoint()
    return found.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict(_rules_for(found, labels, **limits)))


def without_poor_texts(docs: DataFrame, labels: DataFrame, **limits: float) -> DataFrame:
    """The rows of ``docs`` that ``quality_verdicts`` keeps, all columns as they were."""
    checkpoint_root(docs.sparkSession)
    rules = _rules_for(text_statistics(docs), labels, **limits)
    rows = text_statistics(docs.select("doc_id", "text", F.struct("*").alias("_row")), "_row")
    return rows.where(~base_failed() & verdict(rules)).select("_row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict for every document, by rules learned from the ``labels`` table."""
    return quality_verdicts(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
