"""Near-duplicate documents by SimHash fingerprints, joined through a binary trie.

A fingerprint has a bit for each of 64 bits of a shingle's hash, set where over
half of the document's shingles set it. Documents whose fingerprints differ in
few bits are linked.

The links are found by joining the binary trie of all fingerprints with itself:
a pair of nodes is followed to its pairs of children, the bits in which the two
paths differ are added up, and a pair is dropped as soon as they exceed the
limit. The top of the trie is walked once on the driver, over node counts only;
it gives pairs of subtries, and Spark deals each pair to a task that walks the
rest. Subtries with too many fingerprints are cut deeper, so tasks stay bounded.
Each task returns a spanning forest of its links, never all pairs of a group.

A null or blank text has the fingerprint 0 and is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, functions as F

import panelcast
from panelcast.llm.components import connected_components
from panelcast.llm.text import document_key
from panelcast.operators.joins import lookup_join
from panelcast.session import materialize, ship_to_workers

BITS = 64
HASH_SEED = 42
WHITE = b" \t\n\x0b\f\r"
#: Depth of the subtries that tasks get, where they are small enough, and at most.
TOP_DEPTH, MAX_DEPTH = 5, 16
#: Fingerprints of a subtrie from which it is cut deeper.
SUBTRIE_ROWS = 250_000
#: Shingles whose bits are counted together, and node pairs that are followed together.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of one text over word shingles, as an unsigned 64-bit number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = zip(starts[:n].tolist(), ends[len(words) - n:].tolist())
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64, n)
    for at in range(0, n, BLOCK):
        bits = np.unpackbits(hashes[at:at + BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big")


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` (its ``keep`` columns) with ``fingerprint``, the 64 bits as a signed long."""
    ship_to_workers(docs.sparkSession, panelcast)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(_signed(np.array([fingerprint(t, shingle) for t in texts], np.uint64)))

    return docs.select(*(keep or []), simhash(F.col(text)).alias("fingerprint"))


def _subtries(counts: dict[int, int]) -> list[tuple[int, int]]:
    """(prefix, depth) of the subtries that cover all fingerprints, from counts by MAX_DEPTH bits."""
    out, level = [], [(0, 0, counts)]
    while level:
        prefix, depth, inside = level.pop()
        if not inside:
            continue
        if depth >= MAX_DEPTH or depth >= TOP_DEPTH and sum(inside.values()) <= SUBTRIE_ROWS:
            out.append((prefix, depth))
            continue
        bit = MAX_DEPTH - depth - 1
        for side in (0, 1):
            level.append((2 * prefix + side, depth + 1, {k: n for k, n in inside.items() if k >> bit & 1 == side}))
    return out


def _close_subtries(nodes: list[tuple[int, int]], limit: int) -> list[tuple[int, int, int]]:
    """(pair, node, side) for all pairs of subtries whose common depth differs in at most ``limit`` bits."""
    rows, pair = [], 0
    for i, (p, d) in enumerate(nodes):
        for j in range(i, len(nodes)):
            q, e = nodes[j]
            common = min(d, e)
            if ((p >> d - common) ^ (q >> e - common)).bit_count() <= limit:
                rows += [(pair, i, 0)] if i == j else [(pair, i, 0), (pair, j, 1)]
                pair += 1
    return rows


def trie_links(values: np.ndarray, others: np.ndarray | None, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted fingerprints that differ in at most ``limit`` bits.

    ``others`` None: pairs within ``values``, each once. A trie node is a range of
    a sorted array. Pairs of nodes are followed depth first, a block at a time, so
    memory stays bounded; small ranges are compared outright.
    """
    right = values if others is None else others
    if not len(values) or not len(right):
        return
    stack = [(0, np.array([[0, len(values), 0, len(right), 0]], np.int64))]
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > BLOCK:
            stack += [(depth, pairs[at:at + BLOCK]) for at in range(0, len(pairs), BLOCK)]
            continue
        sizes = (pairs[:, 1] - pairs[:, 0]) * (pairs[:, 3] - pairs[:, 2])
        small = (sizes <= 16) | (depth == BITS)
        if small.any():
            yield from _compare(values, right, pairs[small], sizes[small], limit, others is None)
        pairs = pairs[~small]
        if not len(pairs):
            continue
        bit = np.uint64(1 << BITS - 1 - depth)
        cut_a, cut_b = _cuts(values, pairs[:, 0], pairs[:, 1], bit), _cuts(right, pairs[:, 2], pairs[:, 3], bit)
        a = ((pairs[:, 0], cut_a), (cut_a, pairs[:, 1]))
        b = ((pairs[:, 2], cut_b), (cut_b, pairs[:, 3]))
        found = []
        for x in (0, 1):
            for y in (0, 1):
                child = np.stack([*a[x], *b[y], pairs[:, 4] + (x != y)], axis=1)
                live = (child[:, 0] < child[:, 1]) & (child[:, 2] < child[:, 3]) & (child[:, 4] <= limit)
                if others is None and x > y:  # of two mirrored pairs of one node's children one is enough
                    live &= pairs[:, 0] != pairs[:, 2]
                found.append(child[live])
        found = np.concatenate(found)
        if len(found):
            stack.append((depth + 1, found))


def _cuts(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Where in each sorted range, whose higher bits are equal, the given bit turns 1."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ones = (values[np.minimum(middle, len(values) - 1)] & bit) != 0
        high = np.where(open_ & ones, middle, high)
        low = np.where(open_ & ~ones, middle + 1, low)
    return low


def _compare(a, b, pairs, sizes, limit, own) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ends = np.cumsum(sizes)
    for first, last in _blocks(ends):
        own_sizes = sizes[first:last]
        row = np.repeat(np.arange(first, last), own_sizes)
        k = np.arange(len(row)) - np.repeat(np.cumsum(own_sizes) - own_sizes, own_sizes)
        width = pairs[row, 3] - pairs[row, 2]
        i, j = pairs[row, 0] + k // width, pairs[row, 2] + k % width
        near = np.bitwise_count(a[i] ^ b[j]) <= limit
        if own:
            near &= i < j
        yield i[near], j[near]


def _blocks(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches of rows whose sizes add up to about a million at most."""
    first = 0
    while first < len(ends):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + (1 << 20), "right")))
        yield first, last
        first = last


class Forest:
    """Union of numbered items into trees; tells which links joined two trees."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        if i == j:
            return False
        self.parent[max(i, j)] = min(i, j)
        return True


def fingerprint_links(prints: DataFrame, limit: int) -> DataFrame:
    """Links (a, b) between ids whose fingerprints differ in at most ``limit`` bits.

    ``prints`` has one row (fingerprint, id) per distinct fingerprint. The links
    span every group of linked fingerprints; pairs that others imply are left out.
    """
    spark = prints.sparkSession
    ship_to_workers(spark, panelcast)
    prefix = F.shiftrightunsigned("fingerprint", BITS - MAX_DEPTH).cast("int")
    counts = {r[0]: r[1] for r in prints.groupBy(prefix).count().collect()}  # at most 2^MAX_DEPTH rows
    nodes = _subtries(counts)
    pairs = _close_subtries(nodes, limit)
    if not pairs:
        return spark.createDataFrame([], "a long, b long")
    depths = sorted({d for _, d in nodes})
    node_rows = spark.createDataFrame([(d, p, pair, side) for pair, node, side in pairs for p, d in [nodes[node]]],
                                      "depth int, prefix int, pair int, side int")
    placed = prints.withColumn("depth", F.explode(F.array(*[F.lit(d) for d in depths])))
    placed = placed.withColumn("prefix", F.expr(f"int(shiftrightunsigned(fingerprint, {BITS} - depth))"))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for side in (0, 1):
            own = rows[rows["side"] == side]
            values = own["fingerprint"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(values)
            sides.append((values[order], own["id"].to_numpy(np.int64)[order]))
        (a, a_ids), (b, b_ids) = sides
        within = not len(b)
        forest, out = Forest(len(a) + len(b)), []
        for i, j in trie_links(a, None if within else b, limit):
            for x, y in zip(i.tolist(), j.tolist()):
                if forest.join(x, y if within else len(a) + y):
                    out.append((a_ids[x], a_ids[y] if within else b_ids[y]))
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return (placed.join(F.broadcast(node_rows), ["depth", "prefix"])  # bounded by MAX_DEPTH, not by the data
            .groupBy("pair").applyInPandas(links, "a long, b long"))


#: Keys of removed documents that are still sent to every executor: 8 bytes each, some 50 MB as a hash table.
MAX_REMOVED_KEYS = 1_000_000


def near_duplicate_groups(prints: DataFrame, limit: int) -> DataFrame:
    """``prints`` (id, fingerprint) with ``component_id``, the smallest id reachable over links."""
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    groups = connected_components(fingerprint_links(distinct, limit))
    named = materialize(distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle: int, limit: int, id_column: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """One document of each group: the one with the smallest id; one without an id only where none has one.

    Rows are told apart by id and text, so a null or repeated id costs no document its place.
    """
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                        document_key(F.col(id_column), F.col(text)).alias("key"))
    rows = named.select(F.col("key").alias("id"), F.col("doc")[id_column].alias("doc_id"), F.col("doc")[text].alias("text"))
    prints = materialize(fingerprints(rows, shingle, keep=["id", "doc_id"]))
    grouped = materialize(near_duplicate_groups(prints, limit).select("component_id", "doc_id", "id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id"))["id"]
    kept = grouped.groupBy("component_id").agg(first.alias("id")).select("id")
    removed = grouped.join(kept, "id", "left_anti").select(F.col("id").alias("key")).distinct()
    # Far fewer documents go than stay, so their keys alone often spare the texts a shuffle.
    single = lookup_join(named, removed, ["key"], "left_anti", max_rows=MAX_REMOVED_KEYS, derived=True)
    repeated = prints.groupBy("id").count().filter("count > 1").limit(1).count() > 0
    return (single.dropDuplicates(["key"]) if repeated else single).select("doc.*")
