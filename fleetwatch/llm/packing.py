"""Packing tokenized documents into training sequences with little padding.

Documents are tokenized once and cut into full sequences plus a remainder.
Only the histogram of piece lengths (at most as many rows as a sequence has
tokens) reaches the driver.  There, lengths are placed longest first into the
shortest pack that has room, whole groups of equal packs at a time.  The
resulting plan has a few thousand entries at any corpus size; each piece finds
its sequence and offset from its rank among the pieces of its length.
"""

from __future__ import annotations

import heapq
import zlib

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwatch.llm.common import map_batches, save
from fleetwatch.llm.tokens import byte_tokens, tokenizer_file

VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = (("<|endoftext|>", 50256),)
#: Id that ends every document.
END = 1
SEQUENCE = 2048
#: Pieces of one length are ranked in slices, so that a common length is spread over tasks: so many
#: slices, and one more for every SLICE_ROWS pieces.
SLICES, SLICE_ROWS = 256, 1_000_000


def pieces(docs: DataFrame, size: int = SEQUENCE, vocabulary: str = VOCABULARY,
           folder: str | None = None) -> DataFrame:
    """Tokenize every text (null: empty), append ``END`` and cut it into pieces
    of ``size`` ids and a shorter last one."""
    end = np.asarray([END], "<u4").tobytes()

    def cut(batch: dict) -> dict:
        out = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
        tokens = byte_tokens(tokenizer_file(vocabulary, folder), SPECIAL)
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = tokens.packed(text or "") + end
            n = len(ids) // 4
            for start in range(0, n, size):
                part = ids[4 * start:4 * (start + size)]
                for k, v in zip(out, (doc_id, start, len(part) // 4, zlib.crc32(part), n)):
                    out[k].append(v)
        return out

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut,
                       "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def plan(histogram: dict[int, int], size: int = SEQUENCE) -> np.ndarray:
    """Shortest-pack-first packing of a length histogram.

    Returns rows (length, first rank, sequence of that rank, pieces per
    sequence, offset of the first one).  Packs with the same contents form one
    group of consecutive sequences; placing a length changes whole groups."""
    packs: list[tuple[int, int, int]] = []  # used, first sequence, sequences
    rows, opened = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if packs and packs[0][0] + length <= size:
                used, first, count = heapq.heappop(packs)
                until = packs[0][0] if packs else size
                each = min(max(1, (until - used) // length), (size - used) // length)
            else:
                used, first, each = 0, opened, size // length
                count = -(-left // each)
                opened += count
            whole = min(count, left // each)
            rest = left - whole * each if whole < count else 0
            for at, n, k in ((first, whole, each), (first + whole, 1, rest)):
                if n and k:
                    rows.append((length, rank, at, k, used))
                    heapq.heappush(packs, (used + k * length, at, n))
                    rank += n * k
                    left -= n * k
            untouched = count - whole - bool(rest)
            if untouched:
                heapq.heappush(packs, (used, first + count - untouched, untouched))
    return np.asarray(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, size: int = SEQUENCE, vocabulary: str = VOCABULARY, folder: str | None = None) -> DataFrame:
    """One row per piece: where it lies in its document and in which sequence,
    at which offset, it is placed.  Repeated rows are packed as often as they
    occur; an empty table gives no rows."""
    cut = save(pieces(docs, size, vocabulary, folder), "packing-pieces")
    histogram = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}
    rows = plan(histogram, size)

    slices = SLICES + max(histogram.values(), default=0) // SLICE_ROWS
    cut = cut.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(slices)))
    before = (cut.groupBy("length", "slice").count()
              .withColumn("before", F.sum("count").over(
                  Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)))
              .select("length", "slice", F.coalesce("before", F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "start", "ids_crc32")
    ranked = (cut.withColumn("within", F.row_number().over(within) - 1).join(before, ["length", "slice"])
              .withColumn("rank", F.col("before") + F.col("within")).drop("slice", "before", "within"))

    def place(batch: dict) -> dict:
        length, rank = np.asarray(batch["length"], np.int64), np.asarray(batch.pop("rank"), np.int64)
        shift = np.int64(2 ** 48)
        at = rows[np.searchsorted(rows[:, 0] * shift + rows[:, 1], length * shift + rank, "right") - 1]
        nth, each = rank - at[:, 1], at[:, 3]
        return batch | {"sequence_id": at[:, 2] + nth // each, "offset": at[:, 4] + nth % each * length}

    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return map_batches(ranked.select(*columns, "rank"), place,
                       ", ".join(f"{c} long" for c in [*columns, "sequence_id", "offset"]))
