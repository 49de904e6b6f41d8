"""Best-fit packing of tokenised documents into fixed-length training sequences.

Only documents longer than a sequence are cut, into full pieces and a rest.
Pieces are then packed so that few sequences are needed:

1. *Large pieces* (over a third of the capacity) go at most two to a bin. The
   largest open piece is matched with the largest other one that fits beside it.
2. *Small pieces*, in order of falling length, go to the bin with the least
   room that still takes them.

The plan is made from the number of pieces of each length, a table of at most
``capacity`` counts, and says which ranks of each length go to which range of
bins. Its size follows the number of lengths, not the number of documents.
Spark then ranks the pieces within their length and looks up their places.
"""

from __future__ import annotations

import heapq
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CAPACITY = 2048
END_OF_TEXT = 0
SHARD_PIECES = 1_000_000
_KEPT_WORDS = 600_000


#: How the tokenizer file cuts lower-case words of plain characters into the pieces that it encodes one by one.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+"
#: Printable ASCII and the Latin letters from À to ÿ, which the file only lower-cases.
PLAIN = r"[!-~À-ÖØ-öø-ÿ]*"


class WordTokenizer:
    """Ids of whole texts by a lower-case word tokenizer file, the same as the file's own.

    Words between spaces and newlines are encoded apart from each other, so the
    ids of a word are worked out once and kept while the table has room. Words of plain
    characters go straight to the file's vocabulary, all others through the whole tokenizer.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = re.compile(PIECES).findall
        self.is_plain = re.compile(PLAIN).fullmatch
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.model = self.tokenizer.model
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(_KEPT_WORDS + 1, np.int64)

    def _word_ids(self, word: str) -> list[int]:
        if not self.is_plain(word) or any(x in word for x in self.special):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        word = word.lower()
        found = [word] if word.isalpha() else self.pieces(word)
        if not word.isascii():
            found = [self.byte_level.pre_tokenize_str(x)[0][0] for x in found]
        return [token.id for x in found for token in self.model.tokenize(x)]

    def _learn(self, words: list[str]) -> None:
        found, first = [self._word_ids(w) for w in words], len(self.numbers)
        ends = self.starts[first] + np.cumsum([len(x) for x in found])
        if ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), int(ends[-1])), np.uint32)])
        self.ids[self.starts[first] : ends[-1]] = [i for x in found for i in x]
        if first + len(words) >= len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros(len(self.starts) + len(words), np.int64)])
        self.starts[first + 1 : first + 1 + len(words)] = ends
        self.numbers.update(zip(words, range(first, first + len(words)), strict=True))

    def encode(self, text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        if len(self.numbers) > _KEPT_WORDS:
            self._forget()
        numbers = self.numbers
        if new := [w for w in dict.fromkeys(words) if w not in numbers]:
            self._learn(new)
        at = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        starts, lengths = self.starts[at], self.starts[at + 1] - self.starts[at]
        shift = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        return self.ids[shift + np.arange(len(shift))]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a Python worker."""
    return WordTokenizer(path)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = CAPACITY,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise whole documents and cut those over ``capacity``.

    Each document ends with one ``END_OF_TEXT`` id, so a null or empty text is
    one piece of length 1. Returns id, piece, start, length, ids_crc32 and, if
    asked for, the token ids.
    """
    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file)
        for batch in batches:
            rows: list[tuple] = []
            for i, text in enumerate(batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py() or ""), np.uint32(END_OF_TEXT)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    part = ids[start : start + capacity]
                    rows.append((i, start // capacity, start, len(part), zlib.crc32(part.tobytes()), *[part.tolist()] * with_ids))
            if rows:
                at, *columns = zip(*rows, strict=True)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *arrays], names=names)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return source.mapInArrow(cut, schema + ", ids array<long>" * with_ids).withColumnRenamed("id", id_col)


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Places for ``counts[length]`` pieces of each length.

    A row says: the pieces of ``length`` with ranks from ``rank``, ``n`` of
    them, go to the bins from ``bin``, one each, at ``offset``.
    """
    places: list[tuple[int, int, int, int, int]] = []
    open_bins: dict[int, list[tuple[int, int]]] = {}  # room left: ranges of bins as (first, number)
    rooms: list[int] = []
    used = dict.fromkeys(counts, 0)
    bins = 0

    def leave(room: int, first: int, n: int) -> None:
        if room and n:
            if room not in open_bins:
                insort(rooms, room)
                open_bins[room] = []
            open_bins[room].append((first, n))

    def place(length: int, n: int, first: int, room: int) -> None:
        places.append((length, used[length], n, first, capacity - room))
        used[length] += n

    left = {length: n for length, n in counts.items() if n}
    large = [-x for x in left if 3 * x > capacity]
    heapq.heapify(large)
    partners = sorted(-x for x in large)
    while large:
        a = -large[0]
        if not left[a]:
            heapq.heappop(large)
            continue
        while partners and not left[partners[-1]]:
            partners.pop()
        k = bisect_left(partners, capacity - a + 1) - 1
        while k >= 0 and left[partners[k]] < 1 + (partners[k] == a):
            k -= 1
        b = partners[k] if k >= 0 else 0
        n = left[a] if not b else left[a] // 2 if a == b else min(left[a], left[b])
        place(a, n, bins, capacity)
        left[a] -= n
        if b:
            place(b, n, bins, capacity - a)
            left[b] -= n
        leave(capacity - a - b, bins, n)
        bins += n
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                stack = capacity // length
                n = max(1, left[length] // stack)
                leave(capacity, bins, n)
                bins += n
                continue
            room = rooms[k]
            first, n = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room]
                rooms.pop(k)
            # A bin with the least room keeps the least room until the piece no longer fits, so it is filled up.
            stack = min(room // length, left[length])
            full = min(n, left[length] // stack)
            for i in range(stack):
                place(length, full, first, room - i * length)
            left[length] -= stack * full
            leave(room - stack * length, first, full)
            leave(room, first + full, n - full)
    return pd.DataFrame(places, columns=["length", "rank", "n", "bin", "offset"])


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there.

    ``pieces`` needs a ``length`` from 1 to ``capacity`` and should be stored,
    as it is read three times. Ranks come from windows over (length, shard): a common
    length has as many shards as leave about ``shard_pieces`` for one task to sort.
    """
    lengths = pieces.groupBy("length").agg(F.ceil(F.count(F.lit(1)) / shard_pieces).alias("_shards"))
    shard = F.pmod(F.xxhash64(*order), "_shards").cast("int")
    # At most ``capacity`` different lengths are broadcast.
    sharded = pieces.join(F.broadcast(lengths), "length").withColumn("_shard", shard).drop("_shards")
    counts = sharded.groupBy("length", "_shard").agg(F.count(F.lit(1)).alias("_n")).toPandas()
    counts = counts.sort_values(["length", "_shard"])
    counts["_before"] = counts.groupby("length")["_n"].cumsum() - counts["_n"]
    totals = counts.groupby("length")["_n"].sum()
    places = plan_bins({int(k): int(v) for k, v in totals.items()}, capacity).sort_values(["length", "rank"])
    before = {(int(a), int(b)): int(c) for a, b, c in counts[["length", "_shard", "_before"]].itertuples(index=False)}
    # Ranks of all lengths on one line, so that one search finds the place of any piece.
    line = dict(zip(totals.index.astype(int), (totals.cumsum() - totals).astype(int), strict=True))
    first = places["length"].map(line).to_numpy(np.int64) + places["rank"].to_numpy(np.int64)
    bins, offsets = places["bin"].to_numpy(np.int64), places["offset"].to_numpy(np.int64)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        start = [line[a] + before[a, b] for a, b in zip(length, part, strict=True)]
        rank = np.array(start, np.int64) + number.to_numpy(np.int64) - 1
        at = np.searchsorted(first, rank, "right") - 1
        return pd.DataFrame({"sequence_id": bins[at] + rank - first[at], "offset": offsets[at]})

    number = F.row_number().over(Window.partitionBy("length", "_shard").orderBy(*order))
    return (
        sharded.withColumn("_number", number)
        .withColumn("_place", place("length", "_shard", "_number"))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )
