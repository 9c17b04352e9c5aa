"""Quality filtering by weak supervision.

A few rules each call a document good or bad, or abstain. No rule decides alone: expectation-
maximisation over the documents' votes estimates how often each rule is right, and a document is
kept if good quality is then the likelier explanation of its votes.

All work is DataFrame expressions. Documents are first reduced to counts, then to patterns of
votes, of which there are at most 3 to the number of rules.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import let, saved

GOOD, BAD, ABSTAIN = 1, -1, 0
WINDOW = 8
#: Characters that separate words, as a space does.
WORD_GAPS = "\t\n\v\f\r"

class Rule(NamedTuple):
    """Conditions on the counts of text_counts for calling a document good and bad, and the chances
    that the rule is believed to call a good and a bad document bad before any votes are seen. A rule
    that only looks for a defect never calls a document good."""
    good: str | None
    bad: str
    false_alarms: float
    finds: float


#: Repeated words and few words also occur in good texts; the other defects hardly do.
RULES: dict[str, Rule] = {
    "length": Rule("n_words >= 50", "n_words < 20", 0.02, 0.1),
    "word_length": Rule("word_chars between 3.5 * n_words and 8 * n_words", "word_chars < 2 * n_words or word_chars > 12 * n_words", 0.002, 0.2),
    "letters": Rule("10 * n_letters >= 9 * word_chars", "10 * n_letters < 8 * word_chars", 0.002, 0.2),
    "symbols": Rule(None, "10 * n_symbols > n_words", 0.002, 0.2),
    "capitals": Rule(None, "10 * n_capitals > 3 * word_chars", 0.002, 0.2),
    "repeated_words": Rule(None, "10 * n_repeat_words > 2 * n_words", 0.02, 0.2),
    "repeated_lines": Rule(None, "2 * n_dup_lines > n_lines", 0.002, 0.2),
    "stutter": Rule(None, "10 * n_stutters > 2 * n_words", 0.002, 0.2),
    "variety": Rule("2 * n_distinct > n_words", "10 * n_distinct < n_words", 0.002, 0.2),
}
#: Share of good documents, and of good and of bad documents without a defect that a rule calls good,
#: as believed before any votes are seen.
START_GOOD, CONTENT = 0.8, (0.9, 0.6)
#: Weight of these beliefs against the votes of all documents. Without them, the commonest defect alone
#: would come to mean "bad", and documents with any other defect would count as good.
BELIEF = 0.5


def repeated_words(hashes: Column) -> Column:
    """Number of words that lie in a window of 8 words that the text has twice or more, from the
    words' hashes."""
    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            same = F.filter(s, lambda x, i: F.coalesce((F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]),
                                                       F.get(s, i - 1)["h"] == x["h"], F.get(s, i + 1)["h"] == x["h"], F.lit(False)))
            return F.aggregate(
                F.array_sort(F.transform(same, lambda x: x["i"])),
                F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                lambda a, i: F.struct((a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")),
                lambda a: a["n"])

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(placed, repeats))

    def windows_of(pairs: Column) -> Column:
        """Hashes of windows of 8 words, of four hashes of two words each."""
        starts = F.slice(pairs, F.lit(1), F.greatest(F.size(pairs) - WINDOW + 2, F.lit(0)))
        return let(F.transform(starts, lambda p, i: F.xxhash64(p, *[F.get(pairs, i + k) for k in range(2, WINDOW, 2)])), covered)

    def pairs_of(hashes: Column) -> Column:
        return let(F.transform(F.slice(hashes, F.lit(2), F.size(hashes)), lambda h, i: F.xxhash64(F.get(hashes, i), h)), windows_of)

    return let(hashes, pairs_of)


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id and the counts of each text that rules look at, all long; a null text has no words."""
    def without(pattern: str) -> Column:
        return F.length("_text") - F.length(F.regexp_replace("_text", pattern, ""))

    spaced = reduce(lambda text, gap: F.replace(text, F.lit(gap), F.lit(" ")), WORD_GAPS, F.col("_text"))
    parts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")).select(
        "doc_id", "_text", F.array_remove(F.split(spaced, " "), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    parts = parts.select("*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    counts = {
        "n_words": F.size("_hashes"), "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": without(r"[#*$%&|<>]+"), "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": repeated_words(F.col("_hashes")), "n_lines": F.size("_lines"),
        "n_distinct": F.size(F.array_distinct("_hashes")), "n_capitals": without(r"\p{Lu}+"),
        "n_letters": without(r"[\p{L}\p{M}]+"),
        "n_stutters": F.size(F.filter("_hashes", lambda h, i: F.coalesce(h == F.get("_hashes", i - 1), F.lit(False)))),
    }
    return parts.select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()])


def votes(rules: dict[str, Rule]) -> Column:
    """The rules' votes as an array: 3 times the rule's number, and 0 for bad, 1 abstain, 2 good."""
    return F.array(*[(F.when(F.expr(bad), BAD).when(F.expr(good or "false"), GOOD).otherwise(ABSTAIN) + 3 * i + 1).cast("int")
                     for i, (good, bad, *_) in enumerate(rules.values())])


def good_chance(chances: list[tuple[float, float]], good: float) -> Column:
    """Probability that a document with these ``votes`` is good, by each vote's chance for good
    and for bad documents."""
    weight = F.array(*[F.lit(math.log(a / b)) for a, b in chances])
    odds = F.aggregate("votes", F.lit(math.log(good / (1 - good))), lambda total, vote: total + F.get(weight, vote))
    return 1 / (1 + F.exp(-odds))


def estimate_rules(patterns: DataFrame, rules: dict[str, Rule], rounds: int = 30) -> Column:
    """Expectation-maximisation over ``patterns`` of votes with n documents each.

    Returns the probability of good quality as an expression on ``votes``. Each round reads two
    sums for each possible vote; it is the last when the share of good documents has settled.
    """
    start = []  # for bad, abstain and good of each rule: the chances for good and for bad documents
    for rule in rules.values():
        bad = (rule.false_alarms, rule.finds)
        good = tuple(c * (1 - b) for c, b in zip(CONTENT, bad)) if rule.good else (1e-6, 1e-6)
        start += [bad, tuple(1 - b - g for b, g in zip(bad, good)), good]
    chances, share = start, START_GOOD
    for _ in range(rounds):
        sums = {vote: (p, n - p) for vote, p, n in patterns.select("n", good_chance(chances, share).alias("p"), F.explode("votes").alias("vote"))
                .groupBy("vote").agg(F.sum(F.col("n") * F.col("p")), F.sum("n").cast("double")).collect()}
        if not sums:
            break
        size = [sum(sums.get(v, (0, 0))[k] for v in range(3)) for k in (0, 1)]
        belief = [BELIEF * sum(size) * part for part in (START_GOOD, 1 - START_GOOD)]
        chances = [tuple((sums.get(v, (0, 0))[k] + belief[k] * start[v][k]) / (size[k] + belief[k]) for k in (0, 1)) for v in range(len(start))]
        before, share = share, (size[0] + belief[0]) / (sum(size) + sum(belief))
        if abs(share - before) < 1e-5:
            break
    return good_chance(chances, share)


def judge_quality(docs: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """Return doc_id, the counts of text_counts, base_failed, good_probability and kept per row.

    base_failed marks texts under 20 words or with over 30 % of their words in repeated windows;
    they aren't kept. The others are kept if good quality is at least as likely as bad. Repeated
    rows and null ids stay, and each counts as a document.
    """
    rules = rules or RULES
    counts = saved(text_counts(docs), "text-counts")
    voted = counts.withColumn("votes", votes(rules))
    patterns = saved(voted.groupBy("votes").agg(F.count("*").alias("n")), "votes")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (voted.withColumn("base_failed", failed)
            .withColumn("good_probability", estimate_rules(patterns, rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5))
            .drop("votes"))
