"""Draw documents that resemble a target, by importance weights over hashed word runs.

Features are all runs of one to three words, hashed into buckets by CRC-32. Each
task puts the distinct words of a block of texts into an Aho-Corasick automaton,
closed in by delimiters and carrying their checksum and length. One scan of the
block then emits these for every word, and the checksum of a run follows from those
of its words without touching the text again. A bucket's gain is how much more
common it is in the target; gains plus keyed noise rank the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.ranking import global_rank
from shelfwise.llm.storage import shuffles_removed, stash

BUCKETS = 10_000
LONGEST_RUN = 3
BLOCK_BYTES = 8 << 20
"""Text whose words share one automaton; a longer text is a block of its own."""

FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
"""Lower-cases A to Z and turns every ASCII character that is no letter or digit into a space."""


def _zero_bytes() -> np.ndarray:
    """Tables that advance a checksum by 1, 2, 4, ... zero bytes, a byte of it at a time."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, np.uint32(0xEDB88320) ^ (step >> np.uint32(1)), step >> np.uint32(1))
    lanes = [np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)]
    tables = [np.stack([step[x & 255] ^ (x >> np.uint32(8)) for x in lanes])]
    for _ in range(31):
        tables.append(np.stack([_advance(x, tables[-1]) for x in tables[-1]]))
    return np.stack(tables)


def _advance(crc: np.ndarray, table: np.ndarray) -> np.ndarray:
    lanes = [table[k].take((crc >> np.uint32(8 * k)) & np.uint32(255)) for k in range(4)]
    return lanes[0] ^ lanes[1] ^ lanes[2] ^ lanes[3]


ZERO_BYTES = _zero_bytes()


def append(crc: np.ndarray, more: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Checksums of joined byte strings, from those of both parts and the size of the second."""
    out = crc.copy()
    for bit in range(int(size.max(initial=0)).bit_length()):
        some = np.flatnonzero(size >> bit & 1)
        out[some] = _advance(out[some], ZERO_BYTES[bit])
    return out ^ more


def scan_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Checksum, size in bytes and text number of every word, in order."""
    block = b"\n".join(b" %b " % t.translate(FOLDED) for t in texts)
    automaton = ahocorasick.Automaton()
    automaton.add_word("\n", -1)
    for word in set(block.split()):
        automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    automaton.make_automaton()
    payload = np.fromiter(map(itemgetter(1), automaton.iter(block.decode("latin-1"))), np.int64)
    ends = payload < 0
    owner = np.cumsum(ends)[~ends]
    payload = payload[~ends]
    return (payload & 0xFFFFFFFF).astype(np.uint32), payload >> 32, owner


def run_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text number of every run of words, and each text's number of words."""
    word, size, owner = scan_words(texts)
    spaced = append(np.full(len(word), zlib.crc32(b" "), np.uint32), word, size)
    found, owners, run = [word], [owner], word
    for n in range(1, LONGEST_RUN):
        run = append(run[:-1], spaced[n:], size[n:] + 1) if len(run) else run
        inside = owner[n:] == owner[: len(run)]
        found.append(run[inside])
        owners.append(owner[n:][inside])
    return np.concatenate(found) % np.uint32(buckets), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """Texts of a batch in blocks of a bounded size, and where each block begins."""
    texts = batch.column(batch.num_columns - 1)
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    low = 0
    while low < len(ends):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + BLOCK_BYTES, "right")))
        yield low, texts.slice(low, high - low).cast(pa.binary()).to_pylist()
        low = high


def _texts(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select(*columns, F.coalesce("text", F.lit("")).alias("text"))


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Number of word runs of all texts in each bucket: ``bucket``, ``n``. Empty buckets have no row."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in _blocks(batch):
                total += np.bincount(run_buckets(texts, buckets)[0], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    return _texts(docs).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``gain`` of every ``bucket``: its smoothed log-ratio of target to documents, in thousandths, rounded down."""
    both = bucket_counts(docs, buckets).select("bucket", F.col("n").alias("s"), F.lit(0).alias("t"))
    both = both.union(bucket_counts(target, buckets).select("bucket", F.lit(0), "n"))
    every = both.union(docs.sparkSession.range(buckets).select("id", F.lit(0), F.lit(0)))
    counts = stash(every.groupBy("bucket").agg(F.sum("s").cast("double").alias("s"), F.sum("t").cast("double").alias("t")), "bucket-counts")
    all_s, all_t = counts.agg(F.sum("s"), F.sum("t")).first()
    ratio = (F.col("t") + 1) * (all_s + buckets) / ((F.col("s") + 1) * (all_t + buckets))
    return counts.select("bucket", F.floor(1000 * F.log(ratio)).alias("gain"))


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of gains over a text's runs."""
    buckets = len(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in _blocks(batch):
                found, owner, words = run_buckets(texts, buckets)
                sums = [np.bincount(owner, minlength=len(texts)), np.bincount(owner, gains[found], len(texts))]
                columns = [batch.column(0).slice(low, len(texts)), *[pa.array(x.astype(np.int64)) for x in (words, *sums)]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    numbers = [T.StructField(name, T.LongType()) for name in ("n_words", "n_features", "weight")]
    return _texts(docs, "doc_id").mapInArrow(score, T.StructType([docs.schema["doc_id"], *numbers]))


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, fixed by seed and document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents of ``min_words`` or more by resemblance to ``target``.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every
    row of ``docs``; ``rank`` counts the drawn ones from 1 by falling score, then
    rising ``doc_id``, and is null for all others. Both tables need ``text`` only,
    ``docs`` also ``doc_id``. Null and empty texts have no features and weigh 0;
    repeated rows are separate documents; without a target all gains follow from
    the documents alone. Only the gains, one number for each bucket, are collected.
    """
    gains = np.zeros(buckets, np.int64)
    for row in bucket_gains(docs, target, buckets).collect():
        gains[row["bucket"]] = row["gain"]
    weighed = weigh(docs, gains).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    scored = stash(weighed.withColumn("fit", F.col("n_words") >= min_words), "importance")
    drawn = scored.filter("fit").count() * percent // 100
    with shuffles_removed(docs.sparkSession):
        ranked = global_rank(scored, [F.desc("fit"), F.desc("score"), F.asc("doc_id")])
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("fit") & (F.col("rank") <= drawn), F.col("rank")).cast("long").alias("rank"))
