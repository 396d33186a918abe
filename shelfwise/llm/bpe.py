"""Byte-pair encoding and decoding of whole texts for a given tokenizer file.

Texts are split into pieces by the tokenizer's pattern with a built-in function.
Each task then encodes the distinct pieces of its partition together: an index
maps every pair of neighbouring tokens to all places where it occurs. Merges are
applied in ascending rank, each to all its places at once, and only the lists of
pairs beside a merged place change.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

IDS = T.ArrayType(T.IntegerType())
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
BLOCK_PIECES = 4_000_000
ROWS = 1_000
"""Pieces that are encoded together, and documents that are written out together."""
SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"


class Vocabulary:
    """Merges and token bytes of a byte-level BPE tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids = stored["model"]["vocab"]
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        # bytes without a visible character are written as the characters from 256 on
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes = [b""] * self.size
        for token, i in ids.items():
            self.bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for char, b in byte_of.items():
            self.byte_ids[b] = ids[char]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        self.left = np.array([ids[a] for a, _ in pairs])
        self.right = np.array([ids[b] for _, b in pairs])
        self.merged = np.array([ids[a + b] for a, b in pairs])
        keys = self.left * self.size + self.right
        self.rank = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank]

    def pattern(self) -> str:
        """Pieces of a text; special tokens are pieces of their own and end what precedes them."""
        special = "|".join(re.escape(t) for t in sorted(self.special, key=len, reverse=True)) or "(?!)"
        return (
            rf"{special}|'(?:[sdmt]|ll|ve|re)| ?\p{{L}}++| ?\p{{N}}++| ?(?:(?!{special})[^{SPACE}\p{{L}}\p{{N}}])++"
            rf"|[{SPACE}]+(?=$(?!\n)|{special}|[{SPACE}])|[{SPACE}]+"
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 for those that never merge."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((left >= 0) & (right >= 0) & (self.keys[at] == keys), self.rank[at], -1)


def encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of distinct pieces in a row, and where each piece begins."""
    data = np.frombuffer(b"".join(pieces.cast(pa.binary()).to_pylist()), np.uint8)
    sizes = pa.compute.binary_length(pieces).to_numpy()
    begins = np.cumsum(sizes) - sizes + np.arange(len(sizes)) + 1
    # one token for each byte, with a gap before, between and after the pieces
    token = np.full(len(data) + len(sizes) + 1, -1, np.int32)
    token[np.arange(len(data)) + np.repeat(np.arange(len(sizes)), sizes) + 1] = vocabulary.byte_ids[data]
    for text, i in vocabulary.special.items():
        at = pa.compute.index(pieces, text).as_py()
        if at >= 0:
            token[begins[at] : begins[at] + sizes[at]] = -1
            token[begins[at]] = i
    after = np.arange(1, len(token) + 1, dtype=np.int32)
    before = np.arange(-1, len(token) - 1, dtype=np.int32)

    ranks = vocabulary.ranks(token[:-1], token[1:])
    places = np.flatnonzero(ranks >= 0).astype(np.int32)
    places = places[np.argsort(ranks[places], kind="stable")]
    active, cuts = np.unique(ranks[places], return_index=True)
    index: dict[int, list] = {r: [places[a:b]] for r, a, b in zip(active.tolist(), cuts, [*cuts[1:], len(places)], strict=True)}
    queue = active.tolist()
    while queue:
        rank = heapq.heappop(queue)
        at = np.sort(np.concatenate(index.pop(rank)))
        at = at[np.r_[True, at[1:] != at[:-1]]]
        left, right = vocabulary.left[rank], vocabulary.right[rank]
        at = at[(token[at] == left) & (token[after[at]] == right)]
        if left == right and len(at) > 1 and (after[at[:-1]] == at[1:]).any():
            free, taken = [], -1
            for p in at.tolist():  # in a run of equal tokens, every second pair overlaps the last
                if p != taken:
                    free.append(p)
                    taken = after[p]
            at = np.array(free)
        if not len(at):
            continue
        gone = after[at]
        token[at] = vocabulary.merged[rank]
        token[gone] = -1
        following = after[gone]
        after[at] = following
        before[following] = at
        first = np.concatenate([before[at], at])
        found = vocabulary.ranks(token[first], token[after[first]])
        some = np.flatnonzero(found >= 0)
        some = some[np.argsort(found[some], kind="stable")]
        found, first = found[some], first[some]
        cuts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]][: len(found)])
        for r, a, b in zip(found[cuts].tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(found)], strict=False):
            if r in index:
                index[r].append(first[a:b])
            else:
                index[r] = [first[a:b]]
                heapq.heappush(queue, r)
    alive = token >= 0
    passed = np.r_[0, np.cumsum(alive)]
    return token[alive].astype(np.int32), np.r_[passed[begins], passed[-1]]


def _gather(values: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenated slices of ``values``, and the running total of their sizes."""
    sizes = np.diff(starts)[chosen]
    ends = np.cumsum(sizes)
    return values[np.repeat(starts[:-1][chosen] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], np.r_[0, ends]


def encoder(vocabulary: Vocabulary, columns: list[str]) -> Step:
    """Task function that replaces a last column of pieces by ``token_ids``."""

    def finish(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = [b.column(b.num_columns - 1) for b in held]
        coded = pa.chunked_array([x.flatten() for x in lists], pa.string()).dictionary_encode().unify_dictionaries()
        ids, starts = encode_pieces(coded.chunk(0).dictionary, vocabulary) if len(coded) else (np.zeros(0, np.int32), np.zeros(1, np.int64))
        codes = np.concatenate([c.indices.to_numpy() for c in coded.chunks])
        at = 0
        for batch, pieces in zip(held, lists, strict=True):
            ends = np.r_[0, np.cumsum(pieces.value_lengths().to_numpy())] + at
            for low in range(0, batch.num_rows, ROWS):
                own = ends[low : low + ROWS + 1]
                tokens, passed = _gather(ids, starts, codes[own[0] : own[-1]])
                out = pa.ListArray.from_arrays(pa.array(passed[own - own[0]].astype(np.int32)), pa.array(tokens))
                yield pa.RecordBatch.from_arrays([*batch.slice(low, ROWS).columns[:-1], out], [*columns, "token_ids"])
            at = ends[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        pieces = 0
        for batch in batches:
            held.append(batch)
            pieces += len(batch.column(batch.num_columns - 1).flatten())
            if pieces >= BLOCK_PIECES:
                yield from finish(held)
                held, pieces = [], 0
        if held:
            yield from finish(held)

    return run


def decoder(vocabulary: Vocabulary, columns: list[str]) -> Step:
    """Task function that adds ``decoded`` to batches with ``token_ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = np.frombuffer(b"".join(vocabulary.bytes), np.uint8)
        starts = np.r_[0, np.cumsum([len(b) for b in vocabulary.bytes])]
        for batch in batches:
            lists = batch.column("token_ids")
            text, passed = _gather(data, starts, lists.flatten().to_numpy())
            ends = passed[np.r_[0, np.cumsum(pa.compute.fill_null(lists.value_lengths(), 0).to_numpy())]]
            out = pa.StringArray.from_buffers(len(lists), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(text))
            try:
                out.validate(full=True)
            except pa.ArrowInvalid:
                whole = text.tobytes()
                out = pa.array([whole[a:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], out], [*columns, "decoded"])

    return run


def with_pieces(docs: DataFrame, vocabulary: Vocabulary, columns: list[str]) -> DataFrame:
    """The given columns and, last, the pieces of each text."""
    pieces = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(vocabulary.pattern()), F.lit(0))
    return docs.select(*columns, pieces.alias("_pieces"))


def _schema(df: DataFrame, columns: list[str], **added: T.DataType) -> T.StructType:
    return T.StructType([*[df.schema[c] for c in columns], *[T.StructField(name, kind) for name, kind in added.items()]])


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``token_ids`` (array of int) to every row; a null text has none.

    ``tokenizer`` is the path of a byte-level BPE file, read once by the caller.
    Special tokens that stand in a text are encoded as such; none are added.
    Whole texts are encoded, however long. The input's columns stay.
    """
    vocabulary = Vocabulary(tokenizer)
    columns = [c for c in docs.columns if c != "token_ids"]
    return with_pieces(docs, vocabulary, columns).mapInArrow(encoder(vocabulary, columns), _schema(docs, columns, token_ids=IDS))


def decode(tokens: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``: the text of ``token_ids``, special tokens included.

    Bytes that are no valid UTF-8 become replacement characters. Null ids give an
    empty text; an id beyond the vocabulary is an error.
    """
    columns = [c for c in tokens.columns if c != "decoded"]
    return tokens.mapInArrow(decoder(Vocabulary(tokenizer), columns), _schema(tokens, columns, decoded=T.StringType()))


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded`` of every row, in one Python process per task."""
    vocabulary = Vocabulary(tokenizer)
    forth, back = encoder(vocabulary, ["doc_id"]), decoder(vocabulary, ["doc_id", "token_ids"])
    schema = _schema(docs, ["doc_id"], token_ids=IDS, decoded=T.StringType())
    return with_pieces(docs, vocabulary, ["doc_id"]).mapInArrow(lambda batches: back(forth(batches)), schema)
