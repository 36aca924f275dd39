"""Quality rules whose cutoffs keep a promise about good documents.

A rule rejects a document whose rate (symbols per word, say) lies above a
cutoff. Labelled documents decide how low each cutoff may go: per stratum, the
exact binomial upper bound on the share of good documents that the rule
rejects must stay within the rule's part of the allowed loss. Cutoffs are
tried from the loosest on and the first failure ends the descent, so trying
many costs no confidence; the confidence is split evenly over rules and
strata. A stratum with too few labels to prove anything keeps its documents.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopvault.lake import materialize

SPACE = r"[\x20\x09-\x0D]+"
NOT_SPACE = r"[^\x20\x09-\x0D]"
WINDOW_WORDS = 8
#: Cutoffs to try on every rate, loosest first: each a fifth below the one before.
CUTOFFS = [round(2 * 0.8**i, 5) for i in range(28)]
#: Each rule's rate, from the columns of ``text_measures``.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "shouts": ("n_shouts", "n_words"),
    "repeated lines": ("n_dup_lines", "n_lines"),
    "repeated words": ("n_repeat_words", "n_words"),
}


def text_measures(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the text by its measures, over the whole text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_shouts`` (exclamation marks), ``n_lines`` (lines with a
    word), ``n_dup_lines`` (of those, the ones equal to an earlier line) and
    ``n_repeat_words`` (words inside 8-word windows found twice or more). All
    are 0 for a null text.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split("measured", "\n"), lambda line: line.rlike(NOT_SPACE))
    words = F.filter(F.split("measured", SPACE), lambda word: word != "")
    window = lambda i: F.xxhash64(*[F.get("hashes", i + j) for j in range(WINDOW_WORDS)])
    none = F.array().cast("array<long>")
    measured = (
        documents.withColumn("measured", text).drop(text_column)
        .withColumn("lines", lines)
        .withColumn("hashes", F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn("windows", F.when(F.size("hashes") > WINDOW_WORDS, F.transform(F.sequence(F.lit(0), F.size("hashes") - WINDOW_WORDS), window)).otherwise(none))
    )
    # Sorted by hash, equal windows stand side by side; most texts have none and skip the sort.
    placed = F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    measured = measured.withColumn(
        "placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).otherwise(F.array().cast("array<struct<window:bigint,at:int>>"))
    )
    same = lambda here, i: F.coalesce(F.get("placed", i)["window"] == here["window"], F.lit(False))
    twice = F.filter("placed", lambda here, i: same(here, i - 1) | same(here, i + 1))
    measured = measured.withColumn("places", F.sort_array(F.transform(twice, lambda here: here["at"])))
    apart = F.transform("places", lambda at, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("places", i + 1) - at, F.lit(WINDOW_WORDS))))
    return measured.select(
        *[c for c in documents.columns if c != text_column],
        F.size("hashes").cast("long").alias("n_words"),
        F.char_length(F.regexp_replace("measured", SPACE, "")).cast("long").alias("word_chars"),
        F.regexp_count("measured", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("measured", F.lit("!")).cast("long").alias("n_shouts"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.aggregate(apart, F.lit(0).cast("long"), lambda total, words: total + words).alias("n_repeat_words"),
    )


def rate(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def loss_bounded(rejected: int, good: int, share: float, error: float) -> bool:
    """True if, were ``share`` of all good documents rejected or more, seeing at
    most ``rejected`` among ``good`` of them had a chance of at most ``error``."""
    if not good:
        return False
    log_choose = lambda k: math.lgamma(good + 1) - math.lgamma(k + 1) - math.lgamma(good - k + 1)
    return sum(math.exp(log_choose(k) + k * math.log(share) + (good - k) * math.log1p(-share)) for k in range(rejected + 1)) <= error


def certified_cutoffs(labelled: DataFrame, stratum_column: str, allowed_loss: float = 0.05, error: float = 0.05) -> list[dict]:
    """The lowest certified cutoff of each rule and stratum, as (stratum, rule,
    cutoff, good, rejected). ``labelled`` holds the measures of labelled
    documents with ``good``; only counts per stratum, rule and cutoff leave
    the executors. With the chance 1 - ``error``, no stratum loses more than
    ``allowed_loss`` of its good documents to all rules together."""
    step = lambda rule: F.size(F.filter(F.lit(CUTOFFS), lambda cutoff: cutoff >= rate(rule)))
    levels = F.explode(F.array(*[F.struct(F.lit(rule).alias("rule"), step(rule).alias("passed")) for rule in RULES]))
    counts = labelled.where("good").select(F.col(stratum_column).alias("stratum"), levels.alias("level")).groupBy("stratum", "level.rule", "level.passed").count()
    tally: dict = {}
    for row in counts.collect():
        tally.setdefault((row.stratum, row.rule), {})[row.passed] = row["count"]
    strata = {stratum for stratum, _ in tally}
    cutoffs = []
    for (stratum, rule), passed in sorted(tally.items(), key=str):
        good, found = sum(passed.values()), None
        for tried, cutoff in enumerate(CUTOFFS, 1):
            rejected = sum(n for steps, n in passed.items() if steps < tried)
            if not loss_bounded(rejected, good, allowed_loss / len(RULES), error / len(RULES) / len(strata)):
                break
            found = {"stratum": stratum, "rule": rule, "cutoff": cutoff, "good": good, "rejected": rejected}
        cutoffs += [found] if found else []
    return cutoffs


def judge_documents(
    documents: DataFrame,
    labels: DataFrame,
    allowed_loss: float = 0.05,
    error: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
    stratum_column: str = "lang",
    label_column: str = "quality",
) -> DataFrame:
    """One row per document: its id, stratum, measures and ``broken``, the
    sorted names of the rules that reject it.

    ``labels`` has an id and a label, 1 for good. Null strata form a stratum of
    their own; labels that are null or belong to no document count for nothing.
    An empty text breaks no rule. Repeated documents are each reported.
    """
    measures = materialize(text_measures(documents.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(stratum_column).cast("string"), F.lit("")).alias("stratum"), F.col(text_column).alias("text"))))
    good = labels.select(F.col(id_column).alias("id"), (F.col(label_column) == 1).alias("good"))
    cutoffs = certified_cutoffs(measures.join(good, "id"), "stratum", allowed_loss, error)
    table = F.from_json(F.lit(json.dumps([{"stratum": c["stratum"], "rule": c["rule"], "cutoff": c["cutoff"]} for c in cutoffs])), "array<struct<stratum:string,rule:string,cutoff:double>>")
    # One row per stratum with certified rules, so its size follows the number of strata.
    limits = documents.sparkSession.range(1).select(F.inline(table)).groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))
    broken = F.array_compact(F.array(*[F.when(rate(rule) > F.col(f"`{rule}`"), F.lit(rule)) for rule in sorted(RULES)]))
    return measures.join(F.broadcast(limits), "stratum", "left").select(
        F.col("id").alias(id_column), F.col("stratum").alias(stratum_column),
        "n_words", "word_chars", "n_symbols", "n_shouts", "n_lines", "n_dup_lines", "n_repeat_words", broken.alias("broken"),
    )
