"""Near-duplicates: documents that share at least 75% of their five-word runs, found by a multi-index Hamming join.

Each text's set of runs is reduced to a signature of 48 MinHash slots of 16 bits. Two sets with similarity 0.75 agree in
36 slots on average, and practically never in fewer than 25. The signatures are split into 12 chunks of 4 slots. A pair
that differs in at most 23 slots differs in at most one slot of some chunk (pigeonhole), so each chunk is looked up
with each of its slots left out in turn, and no such pair is missed.

Texts with equal sets count as one. Pairs are never listed: signatures in a bucket are compared in numpy and joined into
clusters by a few links each; each cluster's full sets are then read once, and links are confirmed on them, closest
pairs first, until the cluster's components are known exactly. A cluster too large for one task is dealt into blocks,
twice with other neighbours, and what is still apart from its main component then visits every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import bitmap_filter, join_groups, save, with_mark

RUN = 5
SLOTS, CHUNK = 48, 4
MOST_APART = 2 * (SLOTS // CHUNK) - 1
# A pair is linked when 100 * shared runs >= 75 * all runs.
SHARE = 75
# Documents of a bucket whose signatures are compared with each other; those of larger buckets are all linked.
BUCKET = 400
# Documents and runs of a cluster that one task compares; larger clusters are dealt into blocks.
BLOCK_DOCUMENTS, BLOCK_RUNS = 4000, 8_000_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20240229)
_FACTORS = (_random.integers(0, 2**31, SLOTS, np.uint32) << np.uint32(1) | np.uint32(1))[:, None]
_MASKS = _random.integers(0, 2**32, SLOTS, np.uint32)[:, None]


def runs(text: str | None) -> np.ndarray:
    """The sorted 64-bit hashes of the distinct runs of ``RUN`` words; a shorter text is one run, an empty one none."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - RUN + 1)
    rolled = np.full(count, min(len(words), RUN), np.uint64)
    for k in range(min(len(words), RUN)):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * _MIX + hashes[k:count + k]
    rolled = (rolled ^ (rolled >> np.uint64(31))) * _MIX
    return np.unique(rolled ^ (rolled >> np.uint64(30)))


def signature(found: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest hash under each of ``SLOTS`` permutations."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(SLOTS, 2**32 - 1, np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(least, ((short[i:i + 1024] ^ _MASKS) * _FACTORS).min(axis=1), out=least)
    return least.astype(np.uint16)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        out = []
        for text in batch.pop("text"):
            found = runs(text)
            out.append((row, len(found), xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None,
                        signature(found).tobytes() if len(found) else None))
            row += 1
        columns = pd.DataFrame(out, columns=["_row", "n_shingles", "_set", "_signature"])
        yield pd.concat([batch.reset_index(drop=True), columns], axis=1)


def _chunk_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A key for each chunk and each slot of it left out."""
    for batch in batches:
        slots = np.frombuffer(b"".join(batch["_signature"]), np.uint16).reshape(len(batch), -1, CHUNK).astype(np.uint64)
        for chunk in range(SLOTS // CHUNK):
            for left_out in range(CHUNK):
                key = np.full(len(batch), chunk * CHUNK + left_out, np.uint64)
                for k in range(CHUNK):
                    if k != left_out:
                        key = ((key ^ (key >> np.uint64(32))) * _MIX) + slots[:, chunk, k]
                yield pd.DataFrame({"_key": (key * _MIX).view(np.int64), "_node": batch["_node"].to_numpy()})


def _groups(near: np.ndarray) -> np.ndarray:
    """The smallest index each row can reach over the symmetric matrix ``near``."""
    root = np.arange(len(near))
    while True:
        reached = np.minimum(root, np.where(near, root, len(near)).min(axis=1))
        if (reached == root).all():
            return root
        root = reached


def _bucket_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links that join all signatures of a bucket which a chain of close signatures joins."""
    for batch in batches:
        sizes = batch["_nodes"].map(len).to_numpy()
        nodes = np.concatenate([*batch["_nodes"], np.empty(0, np.int64)]).astype(np.int64)
        slots = np.frombuffer(b"".join(s for row in batch["_signatures"] for s in row), np.uint16).reshape(-1, SLOTS)
        starts = np.cumsum(sizes) - sizes
        first = np.repeat(starts, sizes)
        close = (slots != slots[first]).sum(axis=1) <= MOST_APART
        to = np.where(close, first, np.arange(len(nodes)))
        # Where some are far from the first, a chain may still join them.
        for i in np.nonzero((np.add.reduceat(~close, starts) > 0) & (sizes > 2))[0] if len(starts) else ():
            own = slots[starts[i]:starts[i] + sizes[i]]
            to[starts[i]:starts[i] + sizes[i]] = starts[i] + _groups(
                (own[:, None, :] != own[None, :, :]).sum(axis=2) <= MOST_APART)
        linked = to != np.arange(len(nodes))
        yield pd.DataFrame({"a": nodes[linked], "b": nodes[to[linked]]}).drop_duplicates()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of the links ``a``-``b``.

    In each step every node moves to its smallest neighbour and the links move with it, until none is left.
    """
    roots = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = save(both.groupBy(F.col("a").alias("_from")).agg(F.least(F.min("b"), F.col("_from")).alias("_to")), "components")
        if roots is None:
            roots = moves.select(F.col("_from").alias("node"), F.col("_to").alias("root"))
        else:
            roots = (roots.join(moves, F.col("root") == F.col("_from"), "left")
                          .select("node", F.coalesce("_to", "root").alias("root")))
        links = (links.join(moves.withColumnRenamed("_to", "_a"), F.col("a") == F.col("_from")).drop("_from")
                      .join(moves.withColumnRenamed("_to", "_b"), F.col("b") == F.col("_from"))
                      .filter("_a != _b").select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct())
        links = save(links, "components")
        if links.isEmpty():
            return roots


def _alike(one: np.ndarray, other: np.ndarray) -> bool:
    if 100 * min(len(one), len(other)) < SHARE * max(len(one), len(other)):
        return False
    at = np.searchsorted(one, other)
    shared = int((one[np.minimum(at, len(one) - 1)] == other).sum())
    return 100 * shared >= SHARE * (len(one) + len(other) - shared)


def _confirm(block: pd.DataFrame) -> pd.DataFrame:
    """Confirmed links between the block's rows that join all rows which confirmed links can join.

    Rows with the same ``_label`` are joined already. If some rows visit the block, only pairs with a visitor count.
    """
    slots = np.frombuffer(b"".join(block["_signature"]), np.uint16).reshape(-1, SLOTS)
    sets = [np.frombuffer(s, np.uint64) for s in block["_runs"]]
    nodes, visits = block["_node"].to_numpy(), block["_visits"].to_numpy()
    labels = np.unique(block["_label"].to_numpy(), return_inverse=True)[1]
    links = []
    # First each row tries its closest neighbours, which joins most; then all pairs still apart are tried.
    for most in (3, len(block)):
        for i in range(1, len(block)):
            apart = (slots[:i] != slots[i]).sum(axis=1)
            near = (apart <= MOST_APART) & (labels[:i] != labels[i])
            if visits.any():
                near &= visits[:i] != visits[i]
            found = np.flatnonzero(near)
            for j in found[np.argsort(apart[found], kind="stable")][:most]:
                if labels[i] != labels[j] and _alike(sets[i], sets[j]):
                    labels[labels == labels[j]] = labels[i]
                    links.append((nodes[i], nodes[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _confirm_whole(cluster: pd.DataFrame) -> pd.DataFrame:
    """Each row of a whole cluster that is linked with another one, and the smallest node it can reach."""
    order = cluster["_node"].sort_values().to_numpy()
    root = dict(zip(order, order))
    for a, b in _confirm(cluster).itertuples(index=False):
        low, high = sorted((root[a], root[b]))
        root = {node: low if r == high else r for node, r in root.items()}
    return pd.DataFrame([(n, r) for n, r in root.items() if n != r], columns=["node", "root"], dtype="int64")


def _candidates(nodes: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the clusters that chains of close signatures form."""
    keys = nodes.select("_node", "_signature").mapInPandas(_chunk_keys, "_key long, _node long")
    buckets = save(keys.groupBy("_key").agg(F.count("*").alias("_size"), F.min("_node").alias("_first")).filter("_size > 1"), "near-buckets")
    large = (keys.join(buckets.filter(F.col("_size") > BUCKET), "_key")
                 .select(F.col("_node").alias("a"), F.col("_first").alias("b")).filter("a != b"))
    small = (keys.join(buckets.filter(F.col("_size") <= BUCKET).select("_key"), "_key").join(nodes.select("_node", "_signature"), "_node")
                 .groupBy("_key").agg(F.collect_list(F.struct("_node", "_signature")).alias("_members"))
                 .select(F.col("_members._node").alias("_nodes"), F.col("_members._signature").alias("_signatures")))
    return connected_components(save(small.mapInPandas(_bucket_links, "a long, b long").unionByName(large).distinct(), "near-candidates"))


def _components(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the exact components, for the nodes whose root is another one."""
    clusters = save(_candidates(nodes).join(nodes, F.col("node") == F.col("_node"))
                    .select(F.col("root").alias("_cluster"), "_node", "_set", "_signature", "n_shingles", F.col("_best._id").alias("_doc")), "near-clusters")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_RUNS)).cast("int")
    sizes = clusters.groupBy("_cluster").agg(blocks.alias("_blocks"))

    # Only the candidates' texts are read again, each once.
    marks = bitmap_filter(clusters.select(F.xxhash64("_doc").alias("_hash")), "_hash")
    texts = with_mark(docs.select("doc_id", "text"), F.xxhash64("doc_id"), marks, "_wanted").filter("_wanted").select("text")

    def read_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                found = [runs(t).tobytes() for t in batch["text"].iloc[i:i + 1000]]
                yield pd.DataFrame({"_set": [xxhash.xxh3_128_digest(f) for f in found], "_runs": found}).drop_duplicates("_set")

    # The first of equal texts is taken: the filter also lets through copies of a candidate.
    sets = texts.mapInPandas(read_runs, "_set binary, _runs binary").groupBy("_set").agg(F.first("_runs").alias("_runs"))
    members = save(clusters.join(sets, "_set").join(sizes, "_cluster")
                           .select("_cluster", "_blocks", "_node", "_signature", "_runs", F.col("_node").alias("_label"), F.lit(False).alias("_visits")), "near-sets")
    roots = members.filter("_blocks = 1").groupBy("_cluster").applyInPandas(_confirm_whole, "node long, root long")
    large = members.filter("_blocks > 1")
    return roots if large.isEmpty() else roots.unionByName(_large_components(large).filter("node != root"))


def _large_components(members: DataFrame) -> DataFrame:
    """``node`` and ``root`` for clusters that fill several tasks."""
    def confirm(rows: DataFrame) -> DataFrame:
        return rows.groupBy("_cluster", "_block", "_visit").applyInPandas(_confirm, "a long, b long")

    def block(seed: int) -> Column:
        return F.pmod(F.xxhash64("_node", F.lit(seed)), F.col("_blocks"))

    def labelled(links: DataFrame) -> DataFrame:
        roots = connected_components(links)
        return (members.drop("_label").join(roots, F.col("_node") == F.col("node"), "left")
                       .withColumn("_label", F.coalesce("root", "_node")).drop("node", "root"))

    # Twice in blocks, with other neighbours the second time.
    links = save(confirm(members.withColumns({"_block": block(0), "_visit": F.lit(0)})), "near-links")
    links = save(links.unionByName(confirm(labelled(links).withColumns({"_block": block(1), "_visit": F.lit(0)}))), "near-links")
    rows = save(labelled(links), "near-labelled")
    main = (rows.groupBy("_cluster", "_label").count().groupBy("_cluster")
                .agg(F.max(F.struct("count", "_label"))["_label"].alias("_main")))
    # What is apart from the cluster's main component visits every block.
    outside = save(rows.join(main, "_cluster").filter("_label != _main").drop("_main"), "near-outside")
    groups = F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum(F.length("_runs") / 8) / BLOCK_RUNS)).cast("int")
    visits = outside.groupBy("_cluster").agg(groups.alias("_groups"))
    guests = (outside.join(visits, "_cluster").withColumn("_visit", F.pmod(F.xxhash64("_node", F.lit(2)), F.col("_groups")))
                     .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks").cast("long") - 1)))
                     .withColumn("_visits", F.lit(True)))
    hosts = (rows.join(visits, "_cluster").withColumn("_block", block(0))
                 .withColumn("_visit", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_groups").cast("long") - 1))))
    return connected_components(save(links.unionByName(confirm(guests.unionByName(hosts))), "near-links"))


def near_duplicates(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """One row per row of ``docs`` with its group of near-duplicates.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_shingles`` (distinct runs), ``component_id`` (the
    smallest id in the group) and ``kept``: whether the row is its group's one that stays, the first with that id. The
    columns that ``carry`` names are returned too.
    Words are lower-cased (A to Z) and split at ASCII white space. Null texts and texts without words form groups of
    their own. Null ids come last in a group. An empty table gives an empty result.
    """
    names = ["doc_id", *(carry or [])]
    kinds = "".join(f"`{n}` {dict(docs.dtypes)[n]}, " for n in names)
    rows = save(docs.select(*names, "text").mapInPandas(
        _sketch, f"{kinds}_row long, n_shingles long, _set binary, _signature binary"), "near-sketches")
    best = F.struct(F.col("doc_id").isNull().alias("_null"), F.col("doc_id").alias("_id"), F.col("_row"))
    nodes = save(rows.filter("_set is not null").groupBy("_set")
                     .agg(F.min("_row").alias("_node"), F.min(best).alias("_best"), F.first("n_shingles").alias("n_shingles"),
                          F.first("_signature").alias("_signature"), F.count("*").alias("_copies")), "near-nodes")
    roots = save(_components(docs, nodes), "near-components")
    # Roots have no row of their own; every node without one is its own root.
    rooted = (nodes.select("_node", "_best", "_set", "_copies").join(roots, F.col("_node") == F.col("node"), "left")
                   .withColumn("root", F.coalesce("root", "_node")))
    firsts = rooted.groupBy("root").agg(F.min("_best").alias("_first"), F.sum("_copies").alias("_members")).filter("_members > 1").drop("_members")
    groups = save(rooted.join(firsts, "root").select("_set", "_copies", "_first"), "near-groups")
    found = join_groups(rows.filter("_set is not null").drop("_signature"), groups, ["_set"], "_copies")
    together = found.unionByName(rows.filter("_set is null").drop("_signature", "_set"), allowMissingColumns=True)
    return together.select(*names, "n_shingles",
                           F.when(F.col("_first").isNull(), F.col("doc_id")).otherwise(F.col("_first._id")).alias("component_id"),
                           F.coalesce(F.col("_first._row") == F.col("_row"), F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, its columns as they are.

    Only rows that a filter of fixed size takes for ones that go are shuffled; the others stay where they are.
    """
    key = F.xxhash64("doc_id", "text")
    fates = near_duplicates(docs.select("doc_id", "text", key.alias("_key")), carry=["_key"])
    # Of rows alike in id and text, one may stay and the others go.
    gone = save(fates.groupBy("_key").agg(F.max("kept").alias("_one_stays"), F.min("kept").alias("_all_stay"))
                     .filter("not _all_stay").drop("_all_stay"), "near-gone")
    marked = with_mark(docs.withColumn("_key", key), F.col("_key"), bitmap_filter(gone, "_key"), "_doubtful")
    checked = marked.filter("_doubtful").join(gone, "_key", "left")
    parts = (marked.filter("not _doubtful"), checked.filter("_one_stays is null"), checked.filter("_one_stays").dropDuplicates(["_key"]))
    first, *rest = (part.select(*docs.columns) for part in parts)
    for part in rest:
        first = first.unionByName(part)
    return first
