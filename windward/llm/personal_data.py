"""Personal data: fixed formats first, then identifiers found by their context.

Email addresses, IP addresses, card numbers, phone numbers and passwords have
formats that regular expressions find. They are the seeds. The words around
them form lexical patterns, and other tokens with digits stand in patterns too; several
in a row are one identifier, as in a bank account number written in groups.
On the graph of patterns and distinct instances, a pattern is trusted if most
of its instances are known; an unknown instance of trusted patterns becomes
known, and the next pass starts with it. So an account number is found because
account numbers stand where known ones do, not because of its format.

The graph holds hashes of instances, not the data themselves, and counts each
instance once per pattern, so copies of a document add no weight.

Defined results: a NULL text is empty and has no spans. Offsets count code
points; ends are exclusive. Spans of one kind never overlap.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.plans.workspace import run_folder
from windward.sinks.partitions import stage

#: Kinds with a fixed format, in the order in which equal starts are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")

#: A pattern is trusted with so many known instances and such a share of them.
LEAST_KNOWN, LEAST_SHARE = 3, 0.8

_LOCAL_CHARS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PASSWORD = re.compile(r"\b(?:password|passwd|secret|token)\s?[=:]\s?\"?([^\s\"]{8,})", re.I)
_GROUP = r"[\w-]*[0-9][\w-]*"
_IDENTIFIER = re.compile(rf"(?<![^\s\"'(=:|]){_GROUP}(?: {_GROUP})*", re.A)
_WORDS_BEFORE = re.compile(r"(\S*)\s*(\S*)\Z")
_WORD_AFTER = re.compile(r"\S*\s*(\S*)")


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from each @ outwards, which is linear in any text."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(_LOCAL_CHARS))
        free = at + 1
        if start < at and (match := _DOMAIN.match(text, at)):
            free = match.end()
            found.append((start, free))
        at = text.find("@", free)
    return found


def passes_luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def count_digits(text: str) -> int:
    return sum(c.isdigit() for c in text)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of all data with a fixed format, in order."""
    spans = [(s, 0, e) for s, e in emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [
            (m.start(), 3, m.end())
            for m in _PHONE.finditer(text)
            if 10 <= count_digits(m[0]) <= 15
        ]
    return sorted(spans)


def contexts(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns around a span: words before and after, digits masked."""
    far, near = _WORDS_BEFORE.search(text[max(0, start - 60) : start].rstrip(' "\'(')).groups()
    (after,) = _WORD_AFTER.match(text[end : end + 60]).groups()
    far, near, after = (re.sub("[0-9]+", "0", w.lower()) for w in (far, near, after))
    return [f"{near} _"] * bool(near) + [f"{far} {near} _", f"{near} _ {after}"] * bool(far)


def describe(text: str) -> tuple[list, list]:
    """Base spans, and mentions: every seed and every other token with digits."""
    spans = base_spans(text)
    taken = spans
    mentions = [(BASE_KINDS[k], s, e) for s, k, e in spans]
    for m in _PASSWORD.finditer(text):
        mentions.append(("secret", *m.span(1)))
    taken, at = sorted((s, e) for _, s, e in mentions), 0
    unknown = []
    for m in _IDENTIFIER.finditer(text):
        if len(m[0]) < 6 or count_digits(m[0]) < 3:
            continue
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            unknown.append((None, *m.span()))
    return spans, [
        (kind, s, e, xxhash.xxh3_64_intdigest(text[s:e].lower()) >> 1, contexts(text, s, e))
        for kind, s, e in mentions + unknown
    ]


def describe_documents(docs: DataFrame) -> DataFrame:
    span = "struct<start:int,kind:int,end:int>"
    mention = "struct<kind:string,start:int,end:int,instance:long,patterns:array<string>>"

    span_type = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    mention_type = pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int32()),
            ("end", pa.int32()),
            ("instance", pa.int64()),
            ("patterns", pa.list_(pa.string())),
        ]
    )

    @F.arrow_udf(f"struct<spans:array<{span}>,mentions:array<{mention}>>")
    def find(texts: pa.Array) -> pa.Array:
        found = [describe(t or "") for t in texts.to_pylist()]
        names = ("start", "kind", "end"), tuple(f.name for f in mention_type)
        spans, mentions = (
            pa.array([[dict(zip(names[i], x)) for x in row[i]] for row in found], pa.list_(kind))
            for i, kind in enumerate((span_type, mention_type))
        )
        return pa.StructArray.from_arrays([spans, mentions], names=["spans", "mentions"])

    found = docs.select("doc_id", find.asNondeterministic()("text").alias("found"))
    return found.select("doc_id", "found.spans", "found.mentions")


def most_frequent(kind: str) -> Column:
    """The kind that most rows of a group have; of equally frequent ones, the last by name."""
    votes = (F.struct(F.count_if(F.col(kind) == k).alias("n"), F.lit(k).alias("kind")) for k in KINDS)
    return F.array_max(F.array(*votes)).kind


def learn_instances(mentions: DataFrame, folder: str) -> DataFrame:
    """``instance`` and ``found``, the kind, of unknown tokens that trusted patterns surround.

    Every pass but the last makes an instance known for good, so the passes end.
    """
    graph = stage(
        mentions.select("kind", "instance", F.explode("patterns").alias("pattern"))
        .groupBy("pattern", "instance")
        .agg(F.max("kind").alias("kind")),
        folder,
        "graph",
    )
    learnt = None
    while True:
        patterns = graph.groupBy("pattern").agg(
            F.count("kind").alias("known"), F.count("*").alias("all"), most_frequent("kind").alias("found")
        )
        share = F.col("known") / F.col("all")
        trusted = patterns.filter((F.col("known") >= LEAST_KNOWN) & (share >= LEAST_SHARE))
        new = stage(
            graph.filter("kind is null")
            .join(trusted.select("pattern", "found"), "pattern")
            .groupBy("instance")
            .agg(most_frequent("found").alias("found")),
            folder,
            "learnt",
        )
        if new.isEmpty():
            break
        learnt = new if learnt is None else learnt.unionByName(new)
        graph = stage(
            graph.join(new, "instance", "left").select(
                "pattern", "instance", F.coalesce("kind", "found").alias("kind")
            ),
            folder,
            "graph",
        )
    return new if learnt is None else learnt


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document ``base`` and ``spans``, arrays of (start, kind, end).

    ``base`` has the data with a fixed format, with the index in ``BASE_KINDS``
    as kind. ``spans`` has them and all others, with the kind's name, in order.
    """
    folder = run_folder(docs.sparkSession, "personal-data")
    described = stage(describe_documents(docs), folder, "described")
    mentions = described.select("doc_id", F.inline("mentions"))
    learnt = learn_instances(mentions, folder)
    known = mentions.filter("kind is null").join(learnt, "instance")
    known = known.select("doc_id", "start", F.col("found").alias("kind"), "end").unionByName(
        mentions.filter("kind = 'secret'").select("doc_id", "start", "kind", "end")
    )
    more = known.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", F.lit(len(BASE_KINDS)).alias("order"), "kind", "end")).alias("more")
    )
    kinds = F.array(*map(F.lit, BASE_KINDS))
    base = F.transform(
        "spans",
        lambda s: F.struct(
            s.start.alias("start"), s.kind.alias("order"), kinds[s.kind].alias("kind"), s.end.alias("end")
        ),
    )
    every = F.array_sort(F.concat(base, F.coalesce("more", F.slice(base, 1, 0))))
    return described.join(more, "doc_id", "left").select(
        "doc_id", F.col("spans").alias("base"), every.alias("spans")
    )


def count_kind(spans: str, kind: int) -> Column:
    """How many spans are of ``kind``. The lambda takes the span alone, as Spark
    would pass a second argument the span's index."""
    return F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long")


def span_digests(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base spans, and all spans as text."""
    found = find_personal_data(docs)
    written = F.transform("spans", lambda s: F.concat_ws(":", s.kind, s.start, s.end))
    of_base = F.filter("spans", lambda s: s.order < len(BASE_KINDS))
    base = F.transform(of_base, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
    return found.select(
        "doc_id",
        *(count_kind("base", k).alias(f"n_{kind}") for k, kind in enumerate(BASE_KINDS)),
        F.sha2(F.concat_ws(",", base), 256).alias("base_sha256"),
        F.concat_ws(",", written).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span replaced by its kind, such as ``[EMAIL]``.

    ``n_chars``, where there is such a column, follows the new text. Texts
    without personal data stay as they are, NULL included.
    """
    found = find_personal_data(docs).filter(F.size("spans") > 0).select("doc_id", "spans")

    @F.arrow_udf("string")
    def replace(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([mask(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    joined = docs.join(found.withColumnRenamed("spans", "_spans"), "doc_id", "left")
    cleaned = joined.withColumn("text", replace("text", "_spans"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))
    return cleaned.select(docs.columns)


def mask(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    pieces, at = [], 0
    for span in spans:
        if span["end"] <= at:
            continue
        pieces += [text[at : max(at, span["start"])], f"[{span['kind'].upper()}]"]
        at = span["end"]
    return "".join([*pieces, text[at:]])
