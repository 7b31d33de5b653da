"""Removing passages that an earlier document has already.

A byte goes if it lies in a string of ``length`` bytes that also starts in a
document with a smaller id. As in a suffix array built by refining buckets, two
strings are compared by bucket identifiers: strings of 2 bytes have theirs, and the
identifier of a longer string follows from those of its two halves, the second at a
later offset, each level reusing the one before. Identifiers depend on the bytes
alone, so tasks agree on them without sharing an array.

Sorting every suffix would move many times the input. So the positions of a text
are joined into runs: neighbours whose strings have their smallest 8-byte identifier,
the run's anchor, in the same place. Equal strings have equal anchors, and a repeated
passage is made of equal runs, save at its two ends. The work takes three steps:

1. all runs go to buckets by their anchor and are sorted by the identifier of the whole
   run. A run that an earlier document has is removed whole. Different runs may still
   share a string; it reaches from the anchor at least half the remaining length to one
   side, so runs that agree so far on either side are looked at more closely;
2. the strings on that side of those runs are sorted one by one, which finds where passages end;
3. each document loses the bytes found.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from lakeshelf.llm.batches import small_batches, strings, utf8_buffer
from lakeshelf.session import checkpoint_root

BATCH_BYTES = 1 << 20
# Text whose runs a task sorts at a time.
SORTED_BYTES = 16 << 20
# Text whose runs, or whose documents, make up one group; a task holds one at a time.
GROUP_BYTES = 64 << 20
NO_ID = np.iinfo(np.int64).max
WHOLE_RUN, MIXED_RUN, STRING = 0, 1, 2


def join_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The identifier of a string from those of its two parts."""
    joined = first * np.uint64(0x9E3779B97F4A7C15)
    joined += second
    joined ^= joined >> np.uint64(32)
    joined *= np.uint64(0xD6E8FEB86659FD93)
    joined ^= joined >> np.uint64(29)
    return joined


class Runs(NamedTuple):
    """Runs of string starts: first and last start, the start whose string reaches equally far
    to both sides of the anchor, text, anchor's identifier, those of the bytes up to and
    from the anchor, and that of the whole run."""

    first: np.ndarray
    last: np.ndarray
    middle: np.ndarray
    row: np.ndarray
    anchor: np.ndarray
    before: np.ndarray
    after: np.ndarray
    content: np.ndarray


class Strings:
    """The strings of ``length`` bytes (33 to 64) in a few texts."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int):
        self.offsets, self.length = offsets, length
        level = data.astype(np.uint64)
        for width in (1, 2, 4):  # the identifier of up to 8 bytes is the bytes
            level = level[:-width] | level[width:] << np.uint64(8 * width)
        self.of_8 = level

    def _ids(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The identifiers of the strings of ``length`` bytes at ``starts``, from those of
        both halves; the halves of a length that is no power of two overlap."""
        if length == 8:
            return self.of_8[starts]
        half = max(8, 1 << (length - 1).bit_length() - 1)
        return join_ids(self._ids(starts, half), self._ids(starts + length - half, half))

    def ids(self, starts: np.ndarray) -> np.ndarray:
        """The identifiers of the strings at ``starts``."""
        return self._ids(starts, self.length)

    def runs(self) -> Runs:
        """All runs."""
        anchors = join_ids(self.of_8, np.uint64(0))
        least, width, window = anchors, 1, self.length - 7
        while 2 * width <= window:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if window > width:
            least = np.minimum(least[:width - window], least[window - width:])
        begins = np.ones(len(least) + 1, bool)
        begins[1:-1] = least[1:] != least[:-1]
        # The strings that cross from one text into the next belong to none.
        ends = np.maximum(self.offsets[1:] - self.length + 1, self.offsets[:-1])
        begins[np.minimum(self.offsets[:-1], len(least))] = True
        begins[np.minimum(ends, len(least))] = True
        first = np.flatnonzero(begins)
        first, last = first[:-1], first[1:] - 1
        inside = first < ends[np.searchsorted(self.offsets, first, "right") - 1]
        first, last = first[inside], last[inside]
        place = _first_places(anchors, first, least)
        # Where an identifier repeats within a string, the anchor moves: each start is a run.
        moves = place < last
        if moves.any():
            size = (last - first + 1)[moves]
            single = np.repeat(first[moves], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            first, last = np.append(first[~moves], single), np.append(last[~moves], single)
            place = np.append(place[~moves], _first_places(anchors, single, least))
        side = 8 + (self.length - 7) // 2
        latest = len(self.of_8) + 7 - side
        content = join_ids(join_ids(self.ids(first), self.ids(last)), (last - first).astype(np.uint64))
        return Runs(first, last, place + 8 - side, np.searchsorted(self.offsets, first, "right") - 1, least[first],
                    self._ids(np.maximum(place + 8 - side, 0), side), self._ids(np.minimum(place, latest), side), content)


def _first_places(anchors: np.ndarray, starts: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Where the smallest identifier of the string at each start first occurs."""
    place, wanted, left = starts.copy(), least[starts], np.arange(len(starts))
    while len(left):
        left = left[anchors[place[left]] != wanted[left]]
        place[left] += 1
    return place


def _strings(texts: pa.Array, length: int) -> tuple[np.ndarray, Strings | None]:
    """The texts' bytes, and their strings if there can be any."""
    data, offsets = utf8_buffer(texts)
    return data, Strings(data, offsets, length) if len(data) >= length else None


def _ids(column: pa.Array) -> np.ndarray:
    """Document ids; NULL comes after all others."""
    return pc.fill_null(column.cast(pa.int64()), NO_ID).to_numpy(zero_copy_only=False)


def _spread(ids: np.ndarray, groups: int) -> np.ndarray:
    """The group that a document is handled in, as ``_group_of`` has it."""
    return (ids ^ ids >> 7 ^ ids >> 17) % groups


def _group_of(id_column: str, groups: int) -> Column:
    number = F.coalesce(F.col(id_column).cast("long"), F.lit(int(NO_ID)))
    return F.pmod(number.bitwiseXOR(F.shiftright(number, 7)).bitwiseXOR(F.shiftright(number, 17)), F.lit(groups)).cast("int")


def _packed(part: np.ndarray, parts: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """A row for each value of ``part``, with that part of every column as bytes."""
    order = np.argsort(part.astype(np.uint16) if parts < 65536 else part, kind="stable")
    ends = np.cumsum(np.bincount(part, minlength=parts))
    used = np.flatnonzero(np.diff(ends, prepend=0))
    arrays = [pa.array(used.astype(np.int32))]
    for values in columns.values():
        values = values[order]
        arrays.append(pa.array([values[a:b].tobytes() for a, b in zip(np.append(0, ends)[used], ends[used])], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["part", *columns])


def _unpacked(tables: list, column: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(x for t in tables for x in t[column].to_pylist() if x is not None), kind)


def _earlier(keys: list[np.ndarray], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts rows by ``keys`` and then by id, and for each row in that order
    the smallest id with the same keys."""
    order = np.lexsort((ids, *reversed(keys)))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    first = np.flatnonzero(new)
    return order, np.repeat(ids[order][first], np.diff(first, append=len(order)))


RUN_COLUMNS = ("before", "after", "content", "id", "known_content", "known_id")
PACKED = "part int, " + ", ".join(f"{c} binary" for c in RUN_COLUMNS)
FOUND = "part int, kind int, value binary, id binary"


def _collect_runs(parts: int, length: int, id_column: str, text_column: str):
    """Step 1, by batch of documents. Of equal runs only the one with the smallest id has
    to be compared with other batches; the later ones are known to be repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column, SORTED_BYTES):
            found = [[np.empty(0, np.uint64)] * 4 + [np.empty(0, np.int64)]]
            for small in small_batches([batch], text_column, BATCH_BYTES):
                _, strings = _strings(small[text_column], length)
                if strings:
                    runs = strings.runs()
                    found.append([runs.anchor, runs.before, runs.after, runs.content, _ids(small[id_column])[runs.row]])
            anchor, before, after, content, ids = map(np.concatenate, zip(*found))
            order, smallest = _earlier([content], ids)
            new = np.ones(len(order), bool)  # a run may occur many times in one text
            new[1:] = (content[order][1:] != content[order][:-1]) | (ids[order][1:] != ids[order][:-1])
            later = ids[order] > smallest
            # In the order of the batch, ids pack well.
            first, known = np.sort(order[new & ~later]), np.sort(order[new & later])
            part = (anchor >> np.uint64(32)).astype(np.int64) % parts
            # Known repeats need no comparison, and one line may have very many: they go by document.
            for packed in (
                    _packed(part[first], parts, {"before": before[first].astype(np.uint32), "after": after[first].astype(np.uint32),
                                                 "content": content[first], "id": ids[first]}),
                    _packed(_spread(ids[known], parts), parts, {"known_content": content[known], "known_id": ids[known]})):
                yield pa.RecordBatch.from_arrays(
                    [packed["part"], *(packed[c] if c in packed.schema.names else pa.nulls(packed.num_rows, pa.binary())
                                       for c in RUN_COLUMNS)], ["part", *RUN_COLUMNS])

    return run


def _found(kind: int, value: np.ndarray, ids: np.ndarray, groups: int) -> pa.RecordBatch:
    packed = _packed(_spread(ids, groups), groups, {"value": value, "id": ids})
    kinds = pa.array(np.full(packed.num_rows, kind, np.int32))
    return pa.RecordBatch.from_arrays([packed["part"], kinds, packed["value"], packed["id"]], ["part", "kind", "value", "id"])


def _compare_runs(groups: int):
    """Step 1, by bucket: the runs that repeat, and those that may in part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = list(batches)
        before, after, content, ids, known_content, known_ids = (
            _unpacked(tables, c, k) for c, k in zip(RUN_COLUMNS, (np.uint32, np.uint32, np.uint64, np.int64, np.uint64, np.int64)))
        del tables
        order, smallest = _earlier([content, before], ids)
        later = ids[order] > smallest
        yield _found(WHOLE_RUN, np.append(content[order][later], known_content), np.append(ids[order][later], known_ids), groups)
        new = np.ones(len(order), bool)  # the first of each kind of run
        new[1:] = (content[order][1:] != content[order][:-1]) | (before[order][1:] != before[order][:-1])
        first = order[new]
        shared = []
        for side in (before[first], after[first]):
            _, number, count = np.unique(side, return_inverse=True, return_counts=True)
            shared.append(first[count[number] > 1])
        # An inverted identifier stands for the side after the anchor.
        yield _found(MIXED_RUN, np.append(content[shared[0]], ~content[shared[1]]), ids[np.concatenate(shared)], groups)

    return run


def _marked(table: pa.Table, kind: int) -> np.ndarray:
    """Sorted identifiers of what was found of a kind, each joined with its document's id."""
    table = table.filter(pc.equal(table["kind"], kind))
    value, ids = _unpacked([table], "value", np.uint64), _unpacked([table], "id", np.int64)
    return np.unique(join_ids(value, ids.view(np.uint64)))


def _among(values: np.ndarray, ids: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Which values are marked for their document."""
    if not len(marked):
        return np.zeros(len(values), bool)
    wanted = join_ids(values, ids.view(np.uint64))
    return marked[np.minimum(np.searchsorted(marked, wanted), len(marked) - 1)] == wanted


def _starts_in(runs: Runs, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All string starts in the chosen runs, and the run of each."""
    number = np.flatnonzero(chosen)
    size = (runs.last - runs.first + 1)[number]
    run = np.repeat(number, size)
    return runs.first[run] + np.arange(len(run)) - np.repeat(np.cumsum(size) - size, size), run


def _doubtful(runs: Runs, ids: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The string starts in mixed runs, on the sides that other runs share, and the run of each."""
    sides = [_among(content, ids[runs.row], mixed) for content in (runs.content, ~runs.content)]
    starts, run = _starts_in(runs, sides[0] | sides[1])
    middle = runs.middle[run]
    wanted = sides[0][run] & (starts <= middle) | sides[1][run] & (starts >= middle)
    return starts[wanted], run[wanted]


def _compress(text_column: str):
    """Texts as zstandard frames: they are shuffled once and read twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in small_batches(batches, text_column, BATCH_BYTES):
            frames = [compressor.compress(text.encode()) for text in strings(batch[text_column])]
            yield batch.set_column(batch.schema.get_field_index(text_column), text_column, pa.array(frames, pa.binary()))

    return run


def _expand(texts: pa.Table, text_column: str) -> Iterator[pa.RecordBatch]:
    """Small batches of the texts behind the frames."""
    decompressor = zstandard.ZstdDecompressor()
    for batch in texts.to_batches(max_chunksize=1000):
        plain = pa.array([decompressor.decompress(x).decode() for x in batch[text_column].to_pylist()], pa.string())
        batch = batch.set_column(batch.schema.get_field_index(text_column), text_column, plain)
        yield from small_batches([batch], text_column, BATCH_BYTES)


def _list_strings(parts: int, length: int, id_column: str, text_column: str):
    """Step 2, by group of documents: the strings in runs that may repeat in part."""

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        mixed = _marked(found, MIXED_RUN)
        rows = [[np.empty(0, np.uint64), np.empty(0, np.int64)]]
        for batch in _expand(texts, text_column) if len(mixed) else []:
            _, strings = _strings(batch[text_column], length)
            if strings:
                runs, ids = strings.runs(), _ids(batch[id_column])
                starts, run_of = _doubtful(runs, ids, mixed)
                rows.append([strings.ids(starts), ids[runs.row[run_of]]])
        value, ids = map(np.concatenate, zip(*rows))
        part = (value >> np.uint64(20)).astype(np.int64) % parts
        return pa.Table.from_batches([_packed(part, parts, {"value": value, "id": ids})])

    return run


def _compare_strings(groups: int):
    """Step 2, by identifier: the strings that a smaller id has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = list(batches)
        value, ids = _unpacked(tables, "value", np.uint64), _unpacked(tables, "id", np.int64)
        if len(ids):
            order, smallest = _earlier([value], ids)
            later = ids[order] > smallest
            yield _found(STRING, value[order][later], ids[order][later], groups)

    return run


def _remove(length: int, id_column: str, text_column: str, names: list[str]):
    """Step 3, by group of documents."""

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        whole, mixed, single = (_marked(found, kind) for kind in (WHOLE_RUN, MIXED_RUN, STRING))
        results = []
        for batch in _expand(texts, text_column):
            data, strings = _strings(batch[text_column], length)
            offsets = utf8_buffer(batch[text_column])[1] if strings is None else strings.offsets
            starts = np.zeros(len(data) + 1, np.int32)
            if strings and len(whole) + len(single):
                runs, ids = strings.runs(), _ids(batch[id_column])
                of_run = ids[runs.row]
                starts[_starts_in(runs, _among(runs.content, of_run, whole))[0]] = 1
                at, run_of = _doubtful(runs, ids, mixed)
                starts[at[_among(strings.ids(at), of_run[run_of], single)]] = 1
            total = np.cumsum(starts)
            total[length:] -= total[:-length].copy()
            gone = total[:-1] > 0
            removed = np.concatenate(([0], np.cumsum(gone)))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[(offsets > 0) & (offsets < len(data))]
            begins[inner] = gone[inner]
            spans = np.concatenate(([0], np.cumsum(begins)))
            kept, ends = data[~gone].tobytes(), offsets - removed[offsets]
            results.append(pa.RecordBatch.from_arrays(
                [batch[id_column], pa.array(np.diff(offsets)), pa.array(np.diff(removed[offsets])), pa.array(np.diff(spans[offsets])),
                 pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], names))
        schema = pa.schema([(id_column, texts.schema.field(id_column).type), *((n, pa.int64()) for n in names[1:4]), (names[4], pa.binary())])
        return pa.Table.from_batches(results, schema)

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_column: str = "doc_id",
                             text_column: str = "text") -> DataFrame:
    """``(id_column, n_bytes, n_removed, n_spans, kept)``, one row per input row.

    Every byte that lies in a string of ``length`` bytes which also starts in a text
    with a smaller id is removed; ``kept`` holds the others, ``n_spans`` counts the
    removed stretches. Strings never cross texts, and are judged on the input. Rows
    with the same id don't remove each other's passages; a NULL id comes after all
    others; NULL texts are empty. Ids are whole numbers. Other columns are not read.

    The number of groups follows the bytes of the texts, and is no less than
    ``spark.sql.shuffle.partitions``."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select(id_column, text_column)
    size = texts.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES)
    framed = StructType([docs.schema[id_column], StructField(text_column, BinaryType()), StructField("part", IntegerType())])
    grouped = texts.withColumn("part", _group_of(id_column, parts)).mapInArrow(_compress(text_column), framed).groupBy("part")
    found = (texts.mapInArrow(_collect_runs(parts, length, id_column, text_column), PACKED)
             .repartitionById(parts, "part").mapInArrow(_compare_runs(parts), FOUND)).checkpoint()
    strings = (grouped.cogroup(found.where(F.col("kind") == MIXED_RUN).groupBy("part"))
               .applyInArrow(_list_strings(parts, length, id_column, text_column), "part int, value binary, id binary")
               .repartitionById(parts, "part").mapInArrow(_compare_strings(parts), FOUND))
    names = [id_column, "n_bytes", "n_removed", "n_spans", "kept"]
    schema = StructType([docs.schema[id_column], *(StructField(n, LongType()) for n in names[1:4]), StructField("kept", BinaryType())])
    return grouped.cogroup(found.unionByName(strings).groupBy("part")).applyInArrow(
        _remove(length, id_column, text_column, names), schema)
