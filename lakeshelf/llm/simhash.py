"""Near copies by SimHash: 64-bit fingerprints that differ in few bits.

Equal fingerprints are merged first. Two fingerprints within three bits agree
on at least three of six blocks of their bits, so fingerprints are grouped by
every choice of three blocks, and compared within these small groups only. The
comparison keeps bits vertically: plane b holds bit b of many pairs, and a few
bitwise steps per plane count the differences of eight pairs in each byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakeshelf.llm.batches import small_batches, strings
from lakeshelf.operators.graph import bipartite_components
from lakeshelf.session import checkpoint_root

BATCH_BYTES = 4 << 20
SEED = 42
# Fingerprints of one group that a task compares at a time; larger groups are
# compared tile against tile, in tasks of their own.
TILE = 2048

# For each byte, its bits as eight counters of a byte each.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8).copy().view(np.uint64).ravel()


def _shingle_hashes(text: str, length: int) -> list[int]:
    """XXH64 of every run of ``length`` words, or of all words if there are fewer."""
    words = text.encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    last = min(length, len(words)) - 1
    return [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())]


def fingerprints_of(texts: list[str], shingle_words: int = 3) -> np.ndarray:
    """A fingerprint per text: bit b is set if over half the shingles' hashes have it set."""
    result = np.zeros(len(texts), np.uint64)
    hashes: list[int] = []
    rows, firsts, counts = [], [], []
    for row, text in enumerate(texts):
        if own := _shingle_hashes(text, shingle_words):
            rows.append(row)
            firsts.append(len(hashes))
            counts.append(len(own))
            hashes += own
    if not rows:
        return result
    # The eight counters in a word hold 255 at most, so add up in runs of 255.
    runs = [np.arange(first, first + n, 255) for first, n in zip(firsts, counts)]
    spread = SPREAD[np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(spread, np.concatenate(runs), axis=0).view(np.uint8).reshape(-1, 64)
    first_run = np.cumsum([0, *map(len, runs[:-1])])
    totals = np.add.reduceat(sums.astype(np.int64), first_run, axis=0)
    bits = 2 * totals > np.array(counts)[:, None]
    result[rows] = np.packbits(bits, axis=1).view(">u8").ravel()
    return result


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(id_column, fingerprint)``: the SimHash of every whole text over runs of
    ``shingle_words`` words (A-Z in lower case), as a signed 64-bit number. A text
    without words, an empty one and NULL have fingerprint 0."""
    schema = StructType([docs.schema[id_column], StructField("fingerprint", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column, BATCH_BYTES):
            found = fingerprints_of(strings(batch[text_column]), shingle_words)
            yield pa.RecordBatch.from_arrays([batch[id_column], pa.array(found.view(np.int64))], schema.names)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def within(differences: np.ndarray, max_distance: int) -> np.ndarray:
    """Which of the 64-bit ``differences`` have at most ``max_distance`` bits set.

    Bit planes are added into binary counters that lie across the pairs; counting
    stops as soon as all pairs have run over."""
    n = len(differences)
    planes = np.packbits(np.unpackbits(differences.view(np.uint8)).reshape(n, 64).T, axis=1)
    counters = [np.zeros(planes.shape[1], np.uint8) for _ in range(max_distance.bit_length())]
    over = np.packbits(np.arange(8 * planes.shape[1]) >= n)
    for start in range(0, 64, 8):
        for carry in planes[start:start + 8]:
            for counter in counters:
                carry, counter[:] = counter & carry, counter ^ carry
            over |= carry
        if (over == 255).all():
            return np.zeros(n, bool)
    distance = sum(np.unpackbits(c)[:n].astype(int) << k for k, c in enumerate(counters))
    return (np.unpackbits(over)[:n] == 0) & (distance <= max_distance)


def linked(prints: np.ndarray, group: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint, the index of one in its group that it is linked to,
    directly or over others; its own index if there is none before it. ``group``
    is sorted. Pairs that are already joined are not compared again."""
    root = np.arange(len(prints))
    for shift in range(1, len(prints)):
        left = np.flatnonzero(group[:-shift] == group[shift:])
        if not len(left):
            break
        left = left[root[left] != root[left + shift]]
        if not len(left):
            continue
        left = left[within(prints[left] ^ prints[left + shift], max_distance)]
        for a, b in zip(left.tolist(), (left + shift).tolist()):
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            root[max(a, b)] = min(a, b)
        while len(left) and (root[root] != root).any():
            root = root[root]
    return root


def _link_groups(max_distance: int):
    """Links within the groups of a partition, whose rows are sorted by group."""

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            table = pa.Table.from_batches(held)
            keys = np.stack([table[c].to_numpy() for c in ("choice", "key", "tile_a", "tile_b")])
            starts = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0))))
            cut = int(starts[-1])
            number = np.zeros(table.num_rows, np.int64)
            number[starts[1:]] = 1
            number = np.cumsum(number)
            prints = table["fingerprint"].to_numpy().view(np.uint64)
            if cut:
                yield prints[:cut], number[:cut]
                held = table.slice(cut).to_batches()
        if held:
            prints = pa.Table.from_batches(held)["fingerprint"].to_numpy().view(np.uint64)
            yield prints, np.zeros(len(prints), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for prints, number in whole_groups(batches):
            sizes = np.bincount(number)
            large = np.flatnonzero(sizes > 64)
            ends = np.cumsum(sizes)
            small = ~np.isin(number, large)
            for part, own in [(prints[small], number[small]),
                              *((prints[ends[g] - sizes[g]:ends[g]], np.zeros(sizes[g], int)) for g in large)]:
                root = linked(part, own, max_distance)
                other = np.flatnonzero(root != np.arange(len(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[other].view(np.int64)), pa.array(part[root[other]].view(np.int64))], ["a", "b"])

    return run


def near_pairs(prints: DataFrame, max_distance: int = 3, blocks: int = 6) -> DataFrame:
    """``(a, b)``: enough pairs of distinct fingerprints within ``max_distance`` bits to
    connect all that are linked, directly or over others. ``prints`` has the distinct
    fingerprints in column ``fingerprint``."""
    ends = [64 * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << ends[k + 1]) - (1 << ends[k])) for k in chosen)
             for chosen in combinations(range(blocks), blocks - max_distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed]))
                          .alias("choice", "key"))
    sizes = keyed.groupBy("choice", "key").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    own = F.pmod(F.hash("fingerprint"), "tiles")
    tiled = (keyed.join(sizes, ["choice", "key"]).withColumn("tiles", tiles).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("choice", "key", F.least("own", "other").alias("tile_a"), F.greatest("own", "other").alias("tile_b"), "fingerprint"))
    group = ["choice", "key", "tile_a", "tile_b"]
    return (tiled.repartition(*group).sortWithinPartitions(*group, "fingerprint")
            .mapInArrow(_link_groups(max_distance), "a long, b long").distinct())


def near_copy_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """``(id_column, fingerprint, component_id)``, one row per input row.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id reachable over links. Texts
    without words share fingerprint 0 and are linked like any others. Other
    columns are not read."""
    checkpoint_root(docs.sparkSession)
    found = fingerprints(docs, shingle_words, id_column, text_column).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")).checkpoint()
    pairs = near_pairs(distinct, max_distance).checkpoint()
    links = pairs.select(F.col("a").alias("fingerprint"), F.col("b").alias("hub")).unionByName(
        pairs.select(F.col("b").alias("fingerprint"), F.col("b").alias("hub")))
    component = bipartite_components(links, "fingerprint", "hub")
    labelled = distinct.join(component, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = labelled.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return found.join(members, "fingerprint").select(id_column, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that stand for their group of near copies, with all their
    columns: those with the smallest id. Rows without an id stay."""
    groups = near_copy_groups(docs, shingle_words, max_distance, id_column, text_column)
    dropped = groups.where(F.col(id_column) != F.col("component_id")).select(F.col(id_column).alias("dropped_id"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("id"))
    return rows.join(dropped, rows["id"] == dropped["dropped_id"], "left_anti").select("row.*")
