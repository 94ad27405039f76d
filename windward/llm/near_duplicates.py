"""Near-duplicate documents by a chosen-path similarity join.

Documents become sets of word shingles, and sets become sketches of minwise
tokens: for each of ``WIDTH`` hash functions, the smallest hash in the set.
Two sets agree in a token as often as they are similar.

The join grows a few random trees. A node picks ``BRANCHES`` token positions;
documents that agree in one of them go on to the same child. A node with few
documents is compared exhaustively. A larger one branches again, unless nearly
all of its parent came along: such a family of near copies cannot be divided
by tokens, so it is dealt out in parts that share some members. At a
similarity of 0.8 one tree misses a pair with a probability of about 0.06, and
all ``TREES`` together one in several thousand.

What a node yields is a spanning forest of its likely pairs, not all of them;
each pair is then confirmed on the full shingle sets. Where a pair fails, or a
family was dealt out, the remaining pairs between documents that are not yet
connected are tested too. A node in which many are not connected, such as texts
that share a template, branches again for this; what tokens cannot divide is
compared block by block, spread over tasks. Documents with equal sets are one class from the
start and take part once, so exact copies cost nothing.

Defined results: NULL, empty and blank texts have no shingles and are linked
with nothing. Repeated ids are not expected. The kept document of a group is
the one with the smallest id.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windward.llm.components import connected_components
from windward.llm.shingles import alike, mix, shingle_set
from windward.plans.workspace import run_folder
from windward.sinks.partitions import stage

WIDTH = 512
#: Tokens that nodes branch by are kept whole; of the others, a byte is enough.
TOKENS = 64
TREES, BRANCHES = 3, 2
#: Documents that one task compares with each other, and members that the
#: parts of a family share.
NODE_SIZE, SHARED = 200, 24
#: A child with this share of its parent is a family of near copies.
FAMILY = 0.75
#: A node branches again if its unconnected members are less alike than this on
#: average. Above 1 / BRANCHES, the children would have more pairs than the node.
DIVISIBLE = 0.4
#: Members, about, from which this average is estimated.
SAMPLE = 256
#: How far below the threshold a sketch may estimate a true link: 3.2 standard
#: deviations of the estimate at a similarity of 0.8.
SLACK = 0.057

_SEEDS = mix(np.arange(1, WIDTH // 2 + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)


def sketch(shingles: np.ndarray) -> tuple[bytes, bytes]:
    """The smallest hash under each hash function: the first ones whole, in
    4 bytes each, and the last byte of all.

    One product of 64 bits serves as two hashes of 32.
    """
    least = np.full(WIDTH, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(shingles), 1024):
        block = shingles[start : start + 1024, None] * _SEEDS
        block ^= block >> np.uint64(32)
        np.minimum(least, block.view(np.uint32).min(axis=0), out=least)
    return least[:TOKENS].tobytes(), least.astype(np.uint8).tobytes()


def describe_sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the whole set and its sketch."""

    @F.arrow_udf("struct<n:long,digest:binary,tokens:binary,sketch:binary>")
    def describe(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            found = shingle_set(text, words)
            rows.append((len(found), hashlib.md5(found.tobytes()).digest(), *sketch(found)))
        n, *others = zip(*rows) if rows else [()] * 4
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), *(pa.array(x, pa.binary()) for x in others)],
            names=["n", "digest", "tokens", "sketch"],
        )

    found = docs.select("doc_id", describe.asNondeterministic()("text").alias("set"))
    return found.select("doc_id", "set.*").withColumnRenamed("n", "n_shingles")


def child_nodes(path: Column, tokens: Column) -> Column:
    """The children that a document with this sketch has under the node ``path``."""
    children = []
    for branch in range(BRANCHES):
        position = F.pmod(F.xxhash64(path, F.lit(branch)), F.lit(TOKENS)).cast("int")
        token = F.substr(tokens, position * 4 + 1, F.lit(4))
        children.append(F.xxhash64(path, F.lit(branch), token))
    return F.array(*children)


def grow_trees(sets: DataFrame, total: int, folder: str) -> DataFrame:
    """Leaves of all trees as ``id``, ``path`` and ``n``, the size of the leaf.

    Each round keeps only nodes with company. A child that is not a leaf is
    smaller than its parent by a fixed factor, so the rounds come to an end.
    """
    nodes = sets.select(
        "id",
        "tokens",
        F.explode(F.array(*map(F.lit, range(TREES))).cast("array<long>")).alias("path"),
        F.lit(total).cast("long").alias("n"),
    )
    leaves = []
    while True:
        children = stage(
            nodes.select(
                "id",
                F.col("n").alias("parent_n"),
                F.explode(child_nodes(F.col("path"), F.col("tokens"))).alias("path"),
            ),
            folder,
            "children",
        )
        sizes = children.groupBy("path").agg(
            F.count("*").alias("n"), F.max("parent_n").alias("parent_n")
        )
        is_leaf = (F.col("n") <= NODE_SIZE) | (F.col("n") >= FAMILY * F.col("parent_n"))
        sizes = sizes.filter("n > 1").select("path", "n", is_leaf.alias("leaf"))
        placed = stage(children.select("id", "path").join(sizes, "path"), folder, "nodes")
        leaves.append(placed.filter("leaf").select("id", "path", "n"))
        inner = placed.filter("not leaf")
        if inner.isEmpty():
            break
        nodes = inner.select("id", "path", "n").join(sets.select("id", "tokens"), "id")
    found = leaves[0]
    for more in leaves[1:]:
        found = found.unionByName(more)
    return found


def forest(similarity: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of a maximum spanning forest over the likely pairs."""
    n = len(similarity)
    best, link = np.full(n, -1.0), np.zeros(n, np.int64)
    outside = np.ones(n, bool)
    pairs, at = [], 0
    while True:
        outside[at] = False
        closer = outside & (similarity[at] > best)
        best[closer], link[closer] = similarity[at][closer], at
        rest = np.flatnonzero(outside)
        if not len(rest):
            return pairs
        at = int(rest[best[rest].argmax()])
        if best[at] >= least:
            pairs.append((int(link[at]), at))


def spanning_pairs(group: dict[str, np.ndarray], least: float) -> Iterator[tuple[int, int]]:
    """A spanning forest of the likely pairs of one group."""
    ids, sketches = group["id"], group["sketch"]
    similarity = np.stack([(sketches == own).mean(axis=1) for own in sketches])
    for i, j in forest(similarity, least):
        yield ids[i], ids[j]


def pairs_across(group: dict[str, np.ndarray], least: float) -> Iterator[tuple[int, int]]:
    """All likely pairs of different components in one group.

    Guests stand last; all others are compared with each of them. A guest looks for
    other guests where it is at home only, and a pair that meets in several nodes
    counts in the first, so that every pair comes up once.
    """
    ids, sketches, component = group["id"], group["sketch"], group["component"]
    nodes, here = group["nodes"], group["path"][0]
    residents = len(ids) - np.count_nonzero(group["guest"])
    for i in np.flatnonzero(group["at_home"]):
        rest = max(i + 1, residents)
        near = (sketches[rest:] == sketches[i]).mean(axis=1) >= least
        near &= component[rest:] != component[i]
        for j in np.flatnonzero(near) + rest:
            if min(nodes[i] & nodes[j]) == here:
                yield ids[i], ids[j]


def as_numpy(name: str, values: pa.Array) -> np.ndarray:
    if name == "sketch":
        return np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(-1, WIDTH)
    if name == "nodes":
        return np.fromiter(map(frozenset, values.to_pylist()), object, len(values))
    return values.to_numpy(zero_copy_only=False)


def likely_pairs(members: DataFrame, find: Callable, least: float, order: list[str]) -> DataFrame:
    """Pairs ``a`` < ``b`` that ``find`` yields from each group, and their ``path``.

    A group of ``members`` is a ``part`` of a node, named by its ``path``; its rows come in the
    given order. Sketches of likely pairs agree in a share of ``least`` or more.
    """

    def pairs(rows: dict[str, np.ndarray], end: int) -> pa.RecordBatch:
        path, part = rows["path"][:end], rows["part"][:end]
        new = np.flatnonzero((path[1:] != path[:-1]) | (part[1:] != part[:-1])) + 1
        bounds = [0, *new.tolist(), end]
        found = [
            (min(pair), max(pair), path[start])
            for start, stop in zip(bounds, bounds[1:])
            if stop - start > 1
            for pair in find({name: x[start:stop] for name, x in rows.items()}, least)
        ]
        columns = np.array(found, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["a", "b", "path"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = None  # the last group of a batch may go on in the next
        for batch in batches:
            if not batch.num_rows:
                continue
            more = {name: as_numpy(name, batch.column(name)) for name in batch.schema.names}
            rows = {k: np.concatenate([rows[k], x]) for k, x in more.items()} if rows else more
            path, part = rows["path"], rows["part"]
            whole = np.flatnonzero((path != path[-1]) | (part != part[-1]))
            if len(whole):
                yield pairs(rows, whole[-1] + 1)
                rows = {name: x[whole[-1] + 1 :] for name, x in rows.items()}
        if rows:
            yield pairs(rows, len(rows["path"]))

    return (
        members.repartition("path", "part")
        .sortWithinPartitions("path", "part", *order)
        .mapInArrow(run, "a long, b long, path long")
    )


def texts_to_compare(docs: DataFrame, leaves: DataFrame, pairs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all documents that can stand in a likely pair.

    In a leaf that was compared as a whole, whoever has a likely partner is in the
    spanning forest. A leaf that was dealt out may hide partners in other parts, so
    all of its members count.
    """
    ids = leaves.filter(F.col("n") > NODE_SIZE).select("id")
    for end in "ab":
        ids = ids.unionByName(pairs.select(F.col(end).alias("id")))
    ids = ids.distinct().withColumnRenamed("id", "doc_id")
    return docs.select("doc_id", "text").join(ids.hint("merge"), "doc_id", "left_semi")


def confirm(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``pairs`` with ``linked``, decided on the full shingle sets.

    Texts are moved once to their ids, and from there only those that stand in a pair.
    The pairs grow with the corpus, so no join relies on broadcasting them.
    """

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        found, last, a = [], None, None
        for x, y in zip(left.to_pylist(), right.to_pylist()):
            if a is None or x != last:
                last, a = x, shingle_set(x, words)
            found.append(alike(a, shingle_set(y, words), percent))
        return pa.array(found, pa.bool_())

    left, right = (
        docs.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")).join(
            pairs.select(x).distinct().hint("merge"), x, "left_semi"
        )
        for x in "ab"
    )
    return (
        pairs.join(right.hint("merge"), "b")
        .join(left.hint("merge"), "a")
        .select("a", "b", linked("text_a", "text_b").alias("linked"))
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Documents are linked if their sets of ``words``-word shingles share at least
    ``percent`` of their union; a component holds all that links connect, and
    its smallest id names it.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    least = percent / 100 - SLACK
    described = stage(describe_sets(docs, words), folder, "sets")
    classes = described.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id"))
    members = stage(
        described.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left"),
        folder,
        "members",
    )
    single = members.filter("doc_id = id").select("id")
    sets = stage(
        described.select(F.col("doc_id").alias("id"), "tokens").join(single, "id"),
        folder,
        "classes",
    )
    sketches = described.select(F.col("doc_id").alias("id"), "sketch")
    leaves = stage(grow_trees(sets, sets.count(), folder), folder, "leaves")

    parts = F.ceil(F.col("n") / NODE_SIZE).cast("int")
    shared = (parts > 1) & (F.pmod(F.xxhash64("id", "path"), F.col("n")) < SHARED)
    own_part = F.array(F.pmod(F.xxhash64("path", "id"), parts).cast("int"))
    dealt = leaves.select(
        "id",
        "path",
        F.explode(F.when(shared, F.sequence(F.lit(0), parts - 1)).otherwise(own_part)).alias("part"),
    )
    pairs = likely_pairs(dealt.join(sketches, "id"), spanning_pairs, least, ["id"])
    pairs = stage(pairs, folder, "pairs")
    texts = stage(texts_to_compare(docs, leaves, pairs), folder, "texts")
    tested = stage(confirm(pairs.select("a", "b").distinct(), texts, words, percent), folder, "tested")
    found = stage(connected_components(tested.filter("linked")), folder, "components")

    rest = unsettled(leaves, pairs, tested, found, sets, folder)
    more = likely_pairs(rest.join(sketches, "id"), pairs_across, least, ["guest", "id"])
    more = stage(more.drop("path").join(pairs, ["a", "b"], "left_anti"), folder, "pairs")
    grouped = members.join(found, "id", "left").withColumn("root", F.coalesce("component", "id"))
    component = F.coalesce("root", "doc_id")
    if not more.isEmpty():
        late = stage(confirm(more, texts, words, percent), folder, "tested").filter("linked")
        merged = connected_components(between_components(late, found))
        merged = stage(merged.select(F.col("id").alias("root"), F.col("component").alias("merged")), folder, "merged")
        grouped = grouped.join(merged, "root", "left")
        component = F.coalesce("merged", component)

    return grouped.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )


def between_components(links: DataFrame, found: DataFrame) -> DataFrame:
    """The ``links`` with the components of both ends in place of the ends."""
    for end in "ab":
        component = found.select(F.col("id").alias(end), F.col("component").alias("known"))
        links = links.join(component, end, "left").withColumn(end, F.coalesce("known", end)).drop("known")
    return links.select("a", "b").distinct()


def unsettled(
    leaves: DataFrame,
    pairs: DataFrame,
    tested: DataFrame,
    found: DataFrame,
    tokens: DataFrame,
    folder: str,
) -> DataFrame:
    """Members of nodes in which a pair may have been passed over, dealt into parts.

    These are nodes that gave a pair that failed and is not connected otherwise, and
    families that were dealt out, as far as they hold several components. ``nodes``
    lists all such nodes of a member.
    """
    component_a, component_b = (
        found.select(F.col("id").alias(x), F.col("component").alias(f"component_{x}")) for x in "ab"
    )
    failed = (
        tested.filter("not linked")
        .join(component_a, "a", "left")
        .join(component_b, "b", "left")
        .filter(F.coalesce("component_a", "a") != F.coalesce("component_b", "b"))
        .select("a", "b")
    )
    doubtful = pairs.join(failed, ["a", "b"], "left_semi").select("path")
    doubtful = doubtful.unionByName(leaves.filter(F.col("n") > NODE_SIZE).select("path")).distinct()
    placed = stage(
        leaves.join(doubtful, "path")
        .join(found, "id", "left")
        .select("path", "id", F.coalesce("component", "id").alias("component")),
        folder,
        "doubtful",
    )
    mixed = divide(placed, tokens, folder)
    nodes = mixed.groupBy("id").agg(F.collect_list("path").alias("nodes"))
    return deal_blocks(mixed).join(nodes, "id")


def divide(placed: DataFrame, tokens: DataFrame, folder: str) -> DataFrame:
    """``placed`` in nodes with few guests, or with guests that tokens cannot divide.

    The guests of a node are its members outside its largest component, ``main``.
    ``n`` is the size of that component and ``guests`` their number. Nodes with one
    component are left out.
    """
    settled = []
    while True:
        sizes = placed.groupBy("path", "component").count()
        main = (
            sizes.groupBy("path")
            .agg(
                F.max_by("component", F.struct("count", "component")).alias("main"),
                F.max("count").alias("n"),
                (F.sum("count") - F.max("count")).alias("guests"),
            )
            .filter("guests > 0")
        )
        mixed = stage(placed.join(main, "path"), folder, "mixed")
        crowded = mixed.filter(F.col("guests") > NODE_SIZE)
        if crowded.isEmpty():
            settled.append(mixed)
            break
        divisible = stage(divisible_nodes(crowded, tokens), folder, "divisible")
        settled.append(mixed.join(divisible, "path", "left_anti"))
        placed = stage(
            crowded.join(divisible, "path", "left_semi")
            .join(tokens, "id")
            .select("id", "component", F.explode(child_nodes(F.col("path"), F.col("tokens"))).alias("path"))
            .distinct(),
            folder,
            "children",
        )
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found


def divisible_nodes(crowded: DataFrame, tokens: DataFrame) -> DataFrame:
    """``path`` of the nodes whose guests have few tokens in common, by a sample of them."""
    drawn = F.pmod(F.xxhash64("id", "path"), F.col("guests")) < SAMPLE
    shuffled = F.sort_array(F.collect_list(F.struct(F.xxhash64("id").alias("hash"), "tokens")))
    sampled = (
        crowded.filter((F.col("component") != F.col("main")) & drawn)
        .join(tokens, "id")
        .groupBy("path")
        .agg(shuffled.tokens.alias("drawn"))
        .filter(F.size("drawn") > 1)
    )

    def agreeing(a: Column, b: Column) -> Column:
        return sum(
            (F.substring(a, i, 4) == F.substring(b, i, 4)).cast("int") for i in range(1, 4 * TOKENS, 4)
        )

    following = F.slice("drawn", F.lit(2), F.size("drawn") - 1)
    pairs = F.zip_with(F.slice("drawn", F.lit(1), F.size("drawn") - 1), following, agreeing)
    same = F.aggregate(pairs, F.lit(0), lambda total, n: total + n)
    return sampled.filter(same < DIVISIBLE * TOKENS * (F.size("drawn") - 1)).select("path")


def deal_blocks(mixed: DataFrame) -> DataFrame:
    """The members of each node in parts of two blocks, so that all pairs with a guest meet.

    The largest component and the guests are dealt into blocks of bounded size. A
    part joins a block of guests with one of the largest component, or with a later
    block of guests, whose members do not count as ``guest`` there. Pairs within a
    block of guests are left to the part in which the first of them is ``at_home``.
    """
    blocks = F.ceil(F.col("n") / NODE_SIZE).cast("int")
    guest_blocks = F.ceil(F.col("guests") / NODE_SIZE).cast("int")
    hashed = F.xxhash64("id")
    own = F.pmod(F.shiftright(hashed, 20), guest_blocks).cast("int")
    home = F.pmod(hashed, blocks).cast("int")
    each_guest_block = F.sequence(F.lit(0), guest_blocks - 1)

    def part(first: Column, second: Column, guest: Column, at_home: Column) -> Column:
        number = first.cast("long") * (blocks + guest_blocks) + second
        return F.struct(number.alias("part"), guest.alias("guest"), at_home.alias("at_home"))

    as_main = F.transform(each_guest_block, lambda g: part(g, home, F.lit(False), F.lit(True)))
    with_main = F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda m: part(own, m, F.lit(True), m == home)
    )
    with_guests = F.transform(
        F.filter(each_guest_block, lambda g: g != own),
        lambda g: part(F.least(g, own), blocks + F.greatest(g, own), own < g, g < own),
    )
    is_guest = F.col("component") != F.col("main")
    parts = F.when(is_guest, F.concat(with_main, with_guests)).otherwise(as_main)
    return mixed.select("path", "id", "component", F.inline(parts))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, columns unchanged."""
    kept = near_duplicates(docs, words, percent).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
