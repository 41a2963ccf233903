"""Classes of near-equal documents by a multi-index Hamming join of MinHash signatures.

A signature keeps ``BITS`` bits of the least hash under each of 40 functions.
It is split into 8 chunks of 5 values.  Two signatures that differ in at most
15 values differ in at most one value of some chunk, so they share one of the
40 keys made by leaving one value out of one chunk: no pair within that
distance is lost.  Pairs that are 80 percent similar lie beyond it with a
probability of about 0.003, and most of those share a key even so: about 2 of
100,000 such pairs are missed, and fewer of more similar ones.

Every key's documents are gathered around the least of them, their hub.  Within
a hub's group, full shingle sets are compared by matrix products, block by
block, and only links that join classes leave the task.  Equal sets are folded
before all this, so copies cost one narrow row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unlockstats.llm.components import checkpointed, connected_components
from unlockstats.llm.files import stored
from unlockstats.llm.joins import broadcast_if_small
from unlockstats.llm.shingles import minhashes, mix, shingle_sets
from unlockstats.llm.tokens import release_memory, slices

CHUNKS, VALUES, BITS = 8, 5, 16
# Signatures that differ in more values cannot stem from sets that are similar enough, but for one pair in a million.
FARTHEST = 21
# Shingles and documents in one side of a comparison; larger groups are compared block by block.  The first bounds
# the sets that a task holds, the second its matrices, which have a row and a column for every document.
BLOCK = 1_000_000
BLOCK_DOCUMENTS = 2_000


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Some bits of each set's least hashes, one row per set."""
    least = minhashes(shingles, sizes, CHUNKS * VALUES)
    return (least >> np.uint64(40)) & np.uint64((1 << BITS) - 1)


def chunk_keys(values: np.ndarray) -> np.ndarray:
    """For each signature, a key for every chunk and every value left out of it."""
    keys = []
    for chunk in range(CHUNKS):
        own = values[:, chunk * VALUES : (chunk + 1) * VALUES]
        for out in range(VALUES):
            key = np.full(len(values), chunk * VALUES + out, np.uint64)
            for k in range(VALUES):
                if k != out:
                    key = mix(key) + own[:, k]
            keys.append(mix(key))
    return np.stack(keys, axis=1).view(np.int64)


def _sets(documents: DataFrame, width: int, with_sets: bool) -> DataFrame:
    """Each document's number of shingles and a hash of their set, with its keys or with the set itself."""
    schema = "doc_id bigint, n_shingles bigint, set_hash bigint, " + ("shingles binary" if with_sets else "keys array<bigint>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in slices(batches, "text", 2 << 20):
            found, sizes = shingle_sets(batch.column("text").to_pylist(), width)
            ends = np.cumsum(sizes)
            full = sizes > 0
            hashes = np.zeros(len(sizes), np.uint64)
            if full.any():
                hashes[full] = mix(np.add.reduceat(mix(found), (ends - sizes)[full]) + sizes[full].astype(np.uint64))
            columns = {"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes),
                       "set_hash": pa.array(hashes.view(np.int64), mask=~full)}
            if with_sets:
                columns["shingles"] = pa.array([s.tobytes() for s in np.split(found, ends[:-1])], pa.binary())
            else:
                keys = chunk_keys(signatures(found, sizes))
                columns["keys"] = pa.array([k if some else None for k, some in zip(keys, full)], pa.list_(pa.int64()))
            yield pa.record_batch(columns)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets reach the similarity, by exact sizes of their intersections."""
    shingles, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shared = counts[column] > 1
    order = np.argsort(column[shared], kind="stable")
    row, column = row[shared][order], np.unique(column[shared][order], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        start, end = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[start:end], column[start:end] - low] = 1
        both += part @ part.T
    sizes = np.array([len(s) for s in sets], np.float64)
    return 100 * both >= percent * (sizes[:, None] + sizes - both)


def _trees(near: np.ndarray) -> Iterator[np.ndarray]:
    """Members of each connected component of a symmetric matrix, the least first."""
    left = np.ones(len(near), bool)
    for start in range(len(near)):
        if left[start]:
            found = np.zeros(len(near), bool)
            found[start] = True
            edge = found.copy()
            while edge.any():
                edge = near[edge].any(axis=0) & ~found
                found |= edge
            left &= ~found
            yield np.flatnonzero(found)


def group_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the similar sets of one group into classes, each to the least id of its class."""
    values = signatures(np.concatenate(sets), np.array([len(s) for s in sets]))
    differ = np.zeros((len(sets), len(sets)), np.int8)
    for value in values.T:
        differ += value[:, None] != value
    links = []
    for candidates in _trees(differ <= FARTHEST):
        if len(candidates) > 1:
            near = _similar([sets[k] for k in candidates], percent)
            for members in _trees(near):
                own = ids[candidates[members]]
                links += [(int(i), int(own.min())) for i in own if i != own.min()]
    return links


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The class of near-equal texts that each of the ``documents`` (``doc_id``, ``text``) belongs to.

    Texts are sets of ``width`` consecutive words (separated by ASCII white
    space, A-Z as lower case; a shorter text is one such shingle).  Two are
    linked if their intersection is at least ``percent`` of their union, for
    80 or more.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (the least
    id reachable by links) and ``kept`` (whether it is the document's own).
    Null texts and texts without words are linked with nothing.  Every row is
    returned, repeated ones too; rows with the same id belong to one document.  An
    empty table gives no rows.
    """
    found = checkpointed(_sets(documents, width, with_sets=False))
    distinct = found.where("set_hash IS NOT NULL").groupBy("set_hash").agg(F.min("doc_id").alias("first"))
    distinct = checkpointed(distinct)

    texts = found.select("doc_id", "keys").join(distinct.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    keys = texts.select("doc_id", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    members = keys.join(hubs.drop("last"), "key").select("hub", "doc_id").distinct()
    members = checkpointed(members.join(found.select("doc_id", "n_shingles").distinct(), "doc_id"))

    # A group is dealt into blocks, and each block meets every other one of its group once.
    needed = F.greatest(F.sum("n_shingles") / BLOCK, F.count("*") / BLOCK_DOCUMENTS)
    large = members.groupBy("hub").agg(F.ceil(needed).cast("int").alias("blocks")).where("blocks > 1")  # few hubs have so many
    dealt = members.join(broadcast_if_small(stored(large, "large-groups")), "hub", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = dealt.select("doc_id", "hub", "own", other.alias("other"))
    dealt = dealt.select("doc_id", "hub", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    compared = broadcast_if_small(members.select("doc_id").distinct())
    sets = _sets(documents.join(compared, "doc_id", "left_semi"), width, with_sets=True).select("doc_id", "shingles")

    def link(group: pa.Table) -> pa.Table:
        first = {i: s for i, s in zip(group["doc_id"].to_pylist(), group["shingles"].to_pylist())}
        members = [np.frombuffer(s, np.uint64) for s in first.values()]
        links = group_links(np.array(list(first), np.int64), members, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    links = dealt.join(sets, "doc_id").groupBy("hub", "low", "high").applyInArrow(link, "a bigint, b bigint")
    classes = connected_components(links).withColumnRenamed("node", "first")

    joined = found.drop("keys").join(distinct, "set_hash", "left").join(classes, "first", "left")
    component = F.coalesce("component", "first", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
