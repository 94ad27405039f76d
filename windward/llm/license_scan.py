"""License scan: ordered signature rules with a keyword prefilter.

Every rule names words of which its matches hold one. Documents without any of
them are only read for these. In the others, a rule is tried if its own keyword occurs.
Where detections overlap, one that lies within another gives way, unless its
rule counts more; of two equal ones the rule that counts more stays.

Everything is a Spark SQL expression on one row: no document leaves its task.

Defined results: a NULL text is empty. Words are runs of letters, digits and
non-ASCII characters, with A-Z in lower case; positions count words from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.llm.license_rules import Rule, signature_rules

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Phrases that always count, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Stands before a match; no word can hold it.
MARK = "\x01"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def places(words: Column, pattern: Column, hits: Column) -> Column:
    """``start`` and ``end`` of the matches ``hits`` of ``pattern`` in ``words``, counted in words.

    Each match gets a mark before it, which then stands on its first word.
    """
    marked = F.split(F.regexp_replace(words, pattern, F.lit(f"{MARK}$0")), " ")
    # the space before the first word comes first in the split
    numbered = F.transform(marked, lambda word, i: F.when(F.startswith(word, F.lit(MARK)), i - 1))
    return F.zip_with(
        F.array_compact(numbered),
        hits,
        lambda start, hit: F.struct(start.alias("start"), (start + spaces(hit) + 1).alias("end")),
    )


def detections(words: Column, rules: list[Rule]) -> Column:
    """Matches of all rules whose keyword occurs, before any gives way."""
    by_keyword: dict[str, list[Column]] = {}
    for r in rules:
        by_keyword.setdefault(r.keyword, []).append(
            F.struct(
                F.lit(r.label).alias("label"),
                F.lit(f"(?<= )(?:{r.pattern})(?= )").alias("pattern"),
                F.lit(r.priority).alias("priority"),
                F.lit(r.confidence).alias("confidence"),
            )
        )
    table = F.array(
        *(
            F.struct(F.lit(f" {keyword}").alias("keyword"), F.array(*own).alias("rules"))
            for keyword, own in by_keyword.items()
        )
    )
    tried = F.transform(
        F.flatten(F.filter(table, lambda k: F.contains(words, k.keyword)).rules),
        lambda r: F.struct(r.alias("rule"), F.regexp_extract_all(words, r.pattern, F.lit(0)).alias("hits")),
    )
    return F.flatten(
        F.transform(
            F.filter(tried, lambda t: F.size(t.hits) > 0),
            lambda t: F.transform(
                places(words, t.rule.pattern, t.hits),
                lambda p: F.struct(
                    p.start.alias("start"),
                    p.end.alias("end"),
                    t.rule.priority.alias("priority"),
                    t.rule.label.alias("label"),
                    t.rule.confidence.alias("confidence"),
                ),
            ),
        )
    )


def settle(found: Column, priorities: int) -> Column:
    """``labels`` and the highest ``confidence`` of the detections that no other one covers.

    One sweep by start, the longest first: whatever covers a detection comes before it,
    so it is enough to know how far those seen reach that count at least as much.
    ``reach`` has an entry for each of the ``priorities``.
    """
    swept = F.sort_array(
        F.transform(
            found,
            lambda d: F.struct(
                d.start.alias("start"),
                (-d.end).alias("back"),
                d.priority.alias("priority"),
                d.label.alias("label"),
                d.confidence.alias("confidence"),
            ),
        )
    )

    def step(state: Column, own: Column) -> Column:
        stays = F.get(state.reach, own.priority) < -own.back
        reach = F.transform(
            state.reach, lambda end, p: F.when(p >= own.priority, F.greatest(end, -own.back)).otherwise(end)
        )
        return F.struct(
            reach.alias("reach"),
            F.when(stays, F.array_union(state.labels, F.array(own.label)))
            .otherwise(state.labels)
            .alias("labels"),
            F.when(stays, F.greatest(state.confidence, own.confidence))
            .otherwise(state.confidence)
            .alias("confidence"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), priorities).alias("reach"),
        F.array().cast("array<string>").alias("labels"),
        F.lit(0.0).alias("confidence"),
    )
    return F.aggregate(swept, start, step)


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Per document the number of words, places of the fixed phrases and labels.

    ``score`` is the confidence of the surest detection, 0 without any.
    """
    text = F.coalesce("text", F.lit(""))
    fixed = [Rule(label, p.split()[-2], p, 0, 0.9, (p.split()[0],)) for p, label in PHRASES.items()]
    rules = signature_rules() if rules is None else rules
    lowered = F.translate(text, _UPPER, _LOWER)
    gate = F.lit(False)
    for cue in sorted({cue for rule in fixed + rules for cue in rule.cues}):
        gate = gate | F.contains(lowered, F.lit(cue))
    joined = F.concat(
        F.lit(" "), F.array_join(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), " "), F.lit(" ")
    )
    words = F.col("words")
    read = docs.select(
        "doc_id",
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(gate, joined).alias("words"),
    )
    none = F.array().cast(
        "array<struct<start:int,end:int,priority:int,label:string,confidence:double>>"
    )
    matched = read.select(
        "doc_id",
        "n_words",
        F.when(words.isNotNull(), detections(words, fixed)).otherwise(none).alias("base"),
        settle(
            F.when(words.isNotNull(), detections(words, rules)).otherwise(none),
            1 + max((rule.priority for rule in rules), default=0),
        ).alias("found"),
    )
    starts = F.transform("base", lambda d: d.start.cast("long"))

    base = F.array_distinct(F.transform("base", lambda d: d.label))
    return matched.select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("found.labels"))), ",").alias("labels"),
        F.greatest(
            F.coalesce(F.array_max(F.transform("base", lambda d: d.confidence)), F.lit(0.0)),
            F.col("found.confidence"),
        ).alias("score"),
    )
