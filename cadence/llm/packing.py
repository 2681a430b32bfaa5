"""Packing documents into training sequences by Karmarkar-Karp differencing.

Each document is cut into full sequences and one remainder. Remainders are
dealt at random into groups of bounded size; within a group, multiway
differencing merges partial partitions so that large windows meet small
ones, which gives windows of nearly equal length. If a window is over the
sequence length, the group is partitioned again into one window more.
"""

from __future__ import annotations

import heapq
import os
import zlib
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.text import stored
from cadence.llm.token_cache import encoder

# Remainders of one group; groups are packed independently.
GROUP_PIECES = 2000

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cuts each document's ids (its text's, then ``end_id``) into pieces of ``capacity`` and a remainder."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"], batch["body"]):
                ids = encode(text) + end
                n = len(ids) // 4
                rows += [(doc_id, at, min(capacity, n - at), zlib.crc32(ids[4 * at : 4 * (at + capacity)]), n) for at in range(0, n, capacity)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("body")).mapInPandas(cut, PIECES)


def balanced_windows(lengths: list[int], windows: int) -> list[list[int]]:
    """Partitions item numbers into windows of nearly equal total length by multiway differencing.

    The two partial partitions with the widest spread between largest and
    smallest window are merged, largest onto smallest, until one is left.
    """
    # Windows as (sum, own number, items) in rising order; those not listed are empty.
    heap = [(-n, i, [(n, i, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    if not heap:
        return [[] for _ in range(windows)]
    while len(heap) > 1:
        (_, tie, a), (_, _, b) = heapq.heappop(heap), heapq.heappop(heap)
        a, b = sorted((a, b), key=len, reverse=True)
        if len(b) == 1:
            n, number, items = b[0]
            if len(a) == windows:
                least, _, others = a.pop(0)
                n, items = n + least, items + others
            insort(a, (n, number, items))
        else:
            over = max(0, len(a) + len(b) - windows)
            a = sorted([*a[over:], *b[over:], *((x + y, i, p + q) for (x, i, p), (y, _, q) in zip(a[:over], reversed(b[:over])))])
        spread = a[-1][0] - (a[0][0] if len(a) == windows else 0)
        heapq.heappush(heap, (-spread, tie, a))
    out = [items for *_, items in heap[0][2]]
    return out + [[] for _ in range(windows - len(out))]


def fitting_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """The fewest balanced windows, starting from the total length's need, that all fit the capacity."""
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        out = balanced_windows(lengths, windows)
        if all(sum(lengths[i] for i in w) <= capacity for w in out):
            return [w for w in out if w]
        windows += 1


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: its document, span, checksum and place (``sequence_id``, ``offset``).

    Every token lies in exactly one piece; a sequence holds at most
    ``capacity`` tokens, without gaps. A null or empty text still has its end
    token. Repeated rows are packed as often as they occur. An empty table
    gives no sequence. Other columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, capacity, id_col, text_col), "pack-pieces")
    # A full piece is a sequence of its own, with a negative number; groups number theirs from 0 on.
    loose = pieces.where(F.col("length") < capacity)
    groups = max(1, -(-loose.count() // GROUP_PIECES))

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], kind="stable").reset_index(drop=True)
        sequence, offset = np.zeros(len(group), "int64"), np.zeros(len(group), "int64")
        for k, window in enumerate(fitting_windows(group["length"].tolist(), capacity)):
            at = np.array(sorted(window))
            sequence[at] = int(group["bucket"].iat[0]) * GROUP_SEQUENCES + k
            offset[at] = np.cumsum(group["length"].to_numpy()[at]) - group["length"].to_numpy()[at]
        return group.drop(columns="bucket").assign(sequence_id=sequence, offset=offset)

    # Partition and row number, so that repeated rows spread too.
    bucket = F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(groups))
    shared = loose.withColumn("bucket", bucket).groupBy("bucket").applyInPandas(fill, f"{PIECES}, sequence_id long, offset long")
    full = pieces.where(F.col("length") == capacity).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return shared.unionByName(full)


# Sequence numbers set aside for each group.
GROUP_SEQUENCES = 1 << 24


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or else in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
