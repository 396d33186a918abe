"""Pack tokenised documents into as few sequences of a fixed length as possible.

Documents longer than a sequence are cut; all other pieces stay whole. Pieces are
dealt into parts, each of which fills its sequences by best fit, longest piece
first. Nearly full sequences are done. The emptiest move on as items of their own:
neighbouring parts merge, again by best fit, until one is left. Pieces of a sequence
that another one takes in are only shifted.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from shelfwise.llm.storage import stash

BLOCK_BYTES = 16 << 20
"""Text that is encoded together; a longer text is a block of its own."""
PART_ITEMS = 65_536
"""Pieces that are packed together."""
GROUP = 8
"""Parts that merge into one in each round."""
END = 0
"""Token that closes every document."""

MARK = "\x01"
SPACE, LETTER, DIGIT, SYMBOL, QUOTE, OTHER = range(6)
KIND = np.array(
    [SPACE if c in b"\t\n\v\f\r " else OTHER if c > 127 else LETTER if chr(c).isalpha() else DIGIT if chr(c).isdigit() else QUOTE if c == 39 else SYMBOL for c in range(256)],
    np.uint8,
)
"""Kind of every byte. Quotes may join what follows them, so they count apart."""


def _borders() -> np.ndarray:
    """Whether a text can be cut between two bytes without changing its tokens, by their kinds."""
    cut = np.zeros((8, 8), bool)
    cut[SPACE, 1:6] = cut[1:6, SPACE] = True
    for a, b in ((LETTER, DIGIT), (LETTER, SYMBOL), (DIGIT, SYMBOL)):
        cut[a, b] = cut[b, a] = True
    cut[[LETTER, DIGIT], QUOTE] = True
    return cut.ravel()


BORDERS = _borders()


def segments(texts: pa.Array, special: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Parts of all texts that are encoded independently, and how many each text has.

    The tokenizer splits words, digits and symbols itself; cutting there first lets
    equal parts be encoded once. Special tokens that stand in a text stay whole.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    kinds = KIND.take(data)
    cut = np.ones(len(kinds) + 1, bool)
    if len(kinds):
        cut[1:-1] = BORDERS.take(kinds[:-1] << 3 | kinds[1:])
        whole = data.tobytes()
        for token in map(str.encode, special):
            at = whole.find(token)
            while at >= 0:
                cut[at + 1 : at + len(token)] = False
                at = whole.find(token, at + len(token))
    cut[offsets - offsets[0]] = True
    cuts = np.flatnonzero(cut).astype(np.int32)
    some = np.flatnonzero(kinds.take(cuts[:-1]) != SPACE) if len(kinds) else np.zeros(0, np.int64)
    parts = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts + offsets[0]), texts.buffers()[2])
    return parts.take(pa.array(some)), np.diff(np.searchsorted(cuts[some], offsets - offsets[0]))


def encode_distinct(parts: list[str], tokenizer: Tokenizer, together: int = 200) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all parts, where each part's begin and how many it has.

    A mark behind every part lets many be encoded in one call.
    """
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    joined = np.array([MARK not in p for p in parts], bool) & (len(mark) == 1)
    marked = [parts[i] for i in np.flatnonzero(joined)]
    groups = [f" {MARK} ".join([*marked[i : i + together], ""]) for i in range(0, len(marked), together)]
    alone = [parts[i] for i in np.flatnonzero(~joined)]
    coded = [np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32) for text in [*groups, *alone]]
    stream = np.concatenate([np.zeros(0, np.uint32), *coded[: len(groups)]])
    marks = stream == mark[0]
    sizes = np.zeros(len(parts), np.int64)
    sizes[joined] = np.diff(np.flatnonzero(marks), prepend=-1) - 1
    sizes[~joined] = [len(x) for x in coded[len(groups) :]]
    begins = np.zeros(len(parts), np.int64)
    order = np.r_[np.flatnonzero(joined), np.flatnonzero(~joined)]
    begins[order] = np.cumsum(sizes[order]) - sizes[order]
    return np.concatenate([stream[~marks], *coded[len(groups) :]]), begins, sizes


def encode_texts(texts: pa.Array, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in a row, each closed by :data:`END`, and where each text begins."""
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    parts, counts = segments(texts, special)
    coded = parts.dictionary_encode()
    known, begins, sizes = encode_distinct(coded.dictionary.to_pylist(), tokenizer)
    known, begins, sizes = np.r_[known, np.uint32(END)], np.r_[begins, len(known)], np.r_[sizes, 1]
    code = np.insert(coded.indices.to_numpy(), np.cumsum(counts), len(sizes) - 1)
    lengths = sizes[code]
    ends = np.cumsum(lengths)
    ids = known[np.repeat(begins[code] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]
    closed = np.cumsum(counts + 1)
    return ids, np.r_[0, ends[closed - 1]] if len(closed) else np.zeros(1, np.int64)


def cut_documents(docs: DataFrame, tokenizer: str, length: int) -> DataFrame:
    """Encode all texts and cut them: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``token_ids``.

    ``tokenizer`` is the content of a file of the tokenizers library. ``ids_crc32`` is
    the checksum of a piece's ids as little-endian numbers of four bytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Tokenizer.from_str(tokenizer)
        coder.no_truncation()
        coder.no_padding()
        for batch in batches:
            texts = batch.column("text")
            ends, low = np.cumsum(pc.binary_length(texts).to_numpy()), 0
            while low < len(texts):
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + BLOCK_BYTES, "right")))
                ids, begins = encode_texts(texts.slice(low, high - low), coder)
                pieces = -(-np.diff(begins) // length)
                owner = np.repeat(np.arange(high - low), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = begins[owner] + piece * length
                sizes = np.minimum(begins[owner + 1] - starts, length)
                data = memoryview(ids.astype("<u4").tobytes())
                crc = np.fromiter((zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)), np.int64, len(starts))
                tokens = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(ids)].astype(np.int32)), pa.array(ids.astype(np.int32)))
                columns = [batch.column("doc_id").slice(low, high - low).take(pa.array(owner)), pa.array(piece.astype(np.int32))]
                columns += [pa.array(x) for x in (piece * length, sizes, crc)]
                yield pa.RecordBatch.from_arrays([*columns, tokens], ["doc_id", "piece", "start", "length", "ids_crc32", "token_ids"])
                low = high

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    columns = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids_crc32": T.LongType(), "token_ids": T.ArrayType(T.IntegerType())}
    return texts.mapInArrow(cut, T.StructType([docs.schema["doc_id"], *[T.StructField(n, t) for n, t in columns.items()]]))


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each item and its offset there: longest first, each into the fullest bin with room."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(length + 1)]  # by free space
    free: list[int] = []  # free spaces that occur, in order
    n = 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        at = bisect_left(free, size)
        if at < len(free):
            room = free[at]
            b = open_bins[room].pop()
            if not open_bins[room]:
                free.pop(at)
        else:
            room, b, n = length, n, n + 1
        bins[i], offsets[i] = b, length - room
        rest = room - size
        if rest:
            if not open_bins[rest]:
                insort(free, rest)
            open_bins[rest].append(b)
    return bins, offsets


def _fill(items: DataFrame, length: int) -> DataFrame:
    """Pack the items of each ``part`` by themselves: ``part``, ``item``, ``bin``, ``offset``, ``fill``.

    A bin is named after the item that lies first in it; ``fill`` is its final content.
    """

    def fill(group: pa.Table) -> pa.Table:
        group = group.sort_by("item")
        item, size = group["item"].to_numpy(), group["length"].to_numpy()
        bins, offsets = best_fit(size, length)
        first = np.zeros(len(item), np.int64)
        first[bins[offsets == 0]] = item[offsets == 0]
        columns = [group["part"], *[pa.array(c) for c in (item, first[bins], offsets, np.bincount(bins, size).astype(np.int64)[bins])]]
        return pa.table(columns, ["part", "item", "bin", "offset", "fill"])

    return items.select("part", "item", "length").groupBy("part").applyInArrow(fill, "part long, item long, bin long, offset long, fill long")


def pack(items: DataFrame, length: int) -> DataFrame:
    """Sequence and offset of every item: ``item``, ``sequence_id``, ``offset``.

    ``items`` has ``item`` (long, unique) and ``length`` (1 to ``length``). Best fit
    leaves at most one sequence of a part half empty, and fuller ones never fit
    together. So what can still be merged is that one and a few others with room for
    those of the neighbouring parts; only they move on, and no round grows.
    """
    parts = max(1, -(-items.count() // PART_ITEMS))
    dealt = items.select(F.pmod(F.xxhash64("item"), F.lit(parts)).alias("part"), "item", "length")
    placed = stash(_fill(dealt, length), "packed")
    bins = placed.filter("offset = 0").select("part", "bin", "fill")
    while parts > 1:
        parts = -(-parts // GROUP)
        rank = F.row_number().over(Window.partitionBy("part").orderBy("fill", "bin"))
        emptiest = bins.withColumn("rank", rank).filter(F.col("rank") <= 2 * GROUP)
        left = emptiest.select(F.expr(f"part div {GROUP}").alias("part"), F.col("bin").alias("item"), F.col("fill").alias("length"))
        merged = stash(_fill(left, length), "merged")
        moved = merged.filter("offset > 0").select(F.col("item").alias("bin"), F.col("bin").alias("into"), F.col("offset").alias("shift"))
        shifted = F.col("offset") + F.coalesce("shift", F.lit(0))
        placed = placed.join(moved, "bin", "left").select("item", F.coalesce("into", "bin").alias("bin"), shifted.alias("offset"))
        bins = merged.filter("offset = 0").select("part", "bin", "fill")
    return placed.select("item", F.col("bin").alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048) -> DataFrame:
    """Encode all documents and give every piece its place in a sequence.

    Returns the columns of :func:`cut_documents`, ``sequence_id`` and ``offset``, a row
    for each piece. ``tokenizer`` is the path of a file of the tokenizers library. A
    null or empty text is the closing token alone; repeated rows are separate
    documents. Only ``doc_id`` and ``text`` are used. Places of a sequence are filled
    from 0 without gaps; its end may stay free.
    """
    with open(tokenizer, encoding="utf-8") as file:
        pieces = cut_documents(docs, file.read(), length)
    pieces = stash(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    return pieces.join(pack(pieces.select("item", "length"), length), "item").drop("item")


def sequences(packed: DataFrame) -> DataFrame:
    """Whole training sequences: ``sequence_id`` and ``token_ids``, of a sequence's length at most."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(inside["token_ids"]).alias("token_ids"))
