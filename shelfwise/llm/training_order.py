"""Write token sequences in training order, as shards of fixed-size records.

Documents are encoded and packed into sequences of equal length. A keyed Feistel
permutation gives every sequence its place in the training order, without any
table of random numbers: the same key gives the same order again. Each shard
holds a range of places, so training reads files from start to end, and resumes
at any place by one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.bpe import Vocabulary, encoder, with_pieces
from shelfwise.llm.storage import shuffles_removed, stash

ROUNDS = 6


def permute(index: np.ndarray, count: int, key: int) -> np.ndarray:
    """Places of the given numbers below ``count``: a permutation of 0 to count - 1.

    A Feistel network permutes the numbers of an even number of bits. Whatever
    leaves the range walks on along its cycle until it returns.
    """
    half = np.uint64(max(1, (max(count - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(index).astype(np.uint64)
    todo = np.arange(len(out))
    keys = np.random.default_rng(key).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    with np.errstate(over="ignore"):
        while len(todo):
            left, right = out[todo] >> half, out[todo] & mask
            for k in keys:
                mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
                mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
                left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
            out[todo] = (left << half) | right
            todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def pack(docs: DataFrame, tokenizer: str, length: int, end_token: int) -> DataFrame:
    """Encode texts and pack their tokens into records: ``part``, ``at``, ``record``.

    Documents follow one another within a partition, each closed by ``end_token``;
    the partition's last sequence is filled up with it. Records are little-endian
    unsigned numbers of two bytes, or four if ``end_token`` needs them.
    """
    width = np.dtype("<u2") if end_token < 2**16 else np.dtype("<u4")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest, at, part = np.zeros(0, width), 0, 0

        def records(stream: np.ndarray) -> pa.RecordBatch:
            n = len(stream) // length
            size = length * width.itemsize
            data = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.arange(0, (n + 1) * size, size, dtype=np.int32)), pa.py_buffer(stream.tobytes())])
            return pa.RecordBatch.from_arrays([pa.array(np.full(n, part)), pa.array(np.arange(at, at + n)), data], ["part", "at", "record"])

        for batch in batches:
            if not batch.num_rows:
                continue
            part = batch.column("part")[0].as_py()
            lists = batch.column("token_ids")
            sizes = lists.value_lengths().to_numpy()
            ids = lists.flatten().to_numpy()
            stream = np.insert(ids, np.cumsum(sizes), end_token).astype(width)
            stream = np.concatenate([rest, stream])
            whole = len(stream) // length * length
            if whole:
                yield records(stream[:whole])
                at += whole // length
            rest = stream[whole:]
        if len(rest):
            yield records(np.concatenate([rest, np.full(length - len(rest), end_token, width)]))

    vocabulary = Vocabulary(tokenizer)
    encoded = encoder(vocabulary, ["part"])
    pieces = with_pieces(docs.select("text", F.spark_partition_id().cast("long").alias("part")), vocabulary, ["part"])
    return pieces.mapInArrow(lambda batches: run(encoded(batches)), "part long, at long, record binary")


def write_training_order(
    docs: DataFrame, tokenizer: str, folder: str, end_token: int, length: int = 1024, key: int = 1, shard_records: int = 32_768, waves: int = 2
) -> DataFrame:
    """Write all documents as shards and return their list.

    Shard ``s`` is the one file in ``folder``/shard=s and holds places ``s`` *
    ``shard_records`` onwards, one record after another. A record is ``length``
    tokens and a line break, so place ``p`` begins at byte (``p`` mod
    ``shard_records``) * stride. The list has ``shard``, ``first_place``,
    ``records`` and ``stride``. ``folder`` must not exist yet. Packed sequences are
    stored first, so a repeated task can't change what another one has read. Shards
    are written in ``waves``, each of which shuffles only its part of the tokens.
    """
    packed = stash(pack(docs, tokenizer, length, end_token), "sequences")
    parts = packed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))  # one row per partition
    count = packed.count()

    @F.pandas_udf("long")
    def place(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), count, key))

    numbered = packed.join(F.broadcast(offsets), "part").select(place(F.col("offset") + F.col("at")).alias("place"), "record")
    sharded = numbered.select(F.expr(f"place div {shard_records}").alias("shard"), "place", F.col("record").cast("string").alias("value"))
    tasks = max(1, -(-count // (shard_records * waves)))  # each writes one shard
    with shuffles_removed(docs.sparkSession):
        for wave in range(waves):
            part = sharded.filter(F.col("shard") % waves == wave).repartitionById(tasks, F.expr(f"int(shard div {waves})")).sortWithinPartitions("shard", "place")
            part.select("shard", "value").write.mode("append" if wave else "error").partitionBy("shard").text(folder)
    stride = length * (2 if end_token < 2**16 else 4) + 1
    shards = docs.sparkSession.range((count + shard_records - 1) // shard_records).select(F.col("id").alias("shard"), (F.col("id") * shard_records).alias("first_place"))
    return shards.select("*", F.least(F.lit(shard_records), F.lit(count) - F.col("first_place")).cast("long").alias("records"), F.lit(stride).alias("stride"))
