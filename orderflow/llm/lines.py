"""Fuzzy removal of repeated lines.

Lines are lower-cased, with punctuation and spacing reduced to single spaces.
Lines of at least ``MIN_WORDS`` words take part; shorter ones always stay.

1. The words of a line are ordered from rare to common. Lines of which at most k
   words may differ have one of their first k + 1 words in common, so they meet
   under these words. No similar pair is missed.
2. Lines that meet are compared by length and by 64 to 256 bits, each the parity of some
   of their words. The bits of similar lines differ in no more places than their words.
   Under a word, lines stand by length, and each is compared only up to the longest
   line that can be similar to it.
3. Close lines are linked if the edit similarity of their word sequences is at
   least ``MIN_SIMILARITY``.
4. Of each connected group, equal lines included, the first occurrence by
   document id and line number stays. All others are removed.

Equal lines are one node from the start. Lines that are close under several words
are compared once if they are the same lines each time. More than ``GROUP_LINES``
close lines are compared in blocks spread over tasks.

A null text stays null. Documents keep their other lines in order, and a
document may become empty. Rows that repeat an id count as one document, so an
identical copy of a row keeps and loses the same lines.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm import byte_text as bt
from orderflow.llm.links import contracted, link_groups, spanning_links, whole_groups
from orderflow.llm.membership import with_possible_partner
from orderflow.llm.storage import stored
from orderflow.session import ensure_checkpoint_dir

MIN_WORDS = 5
MIN_SIMILARITY = 0.8
GROUP_LINES = 5_000
SAMPLE_SHARE = 0.05
COMMON_WORDS = 1 << 17
COMPARED_ROWS = 1 << 17
PARITY_WORDS = ((45, 1), (100, 2))  # up to so many words, a line has so many times 64 parity bits; longer ones have four times
_NORMAL = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 or b == 10 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def normal_lines(text: bytes) -> list[bytes]:
    """Every line of the text in normal form."""
    return [b" ".join(line.split()) for line in text.translate(_NORMAL).split(b"\n")]


def _order_within(owners: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The order by owner, then value. Faster than a sort by two columns."""
    by_value = np.argsort(values)
    places = owners[by_value].astype(np.uint64) << np.uint64(32) | np.arange(len(values), dtype=np.uint64)
    return by_value[np.sort(places) & np.uint64(0xFFFFFFFF)]


def numbered_words(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each line's words, in no order, and the lines' bounds among them.

    A word that a line repeats has another hash each time, so lines share as many
    hashes as they have words in common.
    """
    words = bt.split_words(lines, bt.word_table(b" \n"))
    owners, hashes = words.owners(), words.hashes()
    hashes = hashes[_order_within(owners, hashes)]
    place = np.arange(len(hashes))
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
    times = place - np.maximum.accumulate(np.where(repeated, 0, place))
    return bt.mix(hashes + times.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), words.bounds


def _allowed(n_words: np.ndarray, min_similarity: float) -> np.ndarray:
    """Edits that a line of so many words may have."""
    return np.floor((1 - min_similarity) * n_words + 1e-9).astype(np.int64)


def line_keys(lines: list[bytes], common: tuple[np.ndarray, np.ndarray], min_similarity: float) -> tuple[np.ndarray, ...]:
    """Number of words, parity bits and keys of each line; the keys come as bounds and values.

    ``common`` has the sorted hashes of common words and their counts. Keys are 32 bits
    of the words' hashes; lines that meet by chance are told apart like any others.
    """
    words, bounds = numbered_words(lines)
    n_words = np.diff(bounds)
    owners = np.repeat(np.arange(len(lines)), n_words)
    bits = np.zeros(4 * len(lines), np.uint64)
    np.bitwise_xor.at(bits, 4 * owners + (words >> np.uint64(6) & np.uint64(3)).astype(np.int64), np.uint64(1) << (words & np.uint64(63)))
    counts = np.zeros(len(words), np.uint64)
    if len(common[0]):
        at = np.minimum(np.searchsorted(common[0], words), len(common[0]) - 1)
        counts = np.where(common[0][at] == words, common[1][at], counts)
    ordered = counts << np.uint64(48) | words >> np.uint64(16)
    ordered = ordered[_order_within(owners, ordered)]
    taken = np.minimum(n_words, _allowed(n_words, min_similarity) + 1)
    first = np.arange(len(words)) - bounds[owners] < taken[owners]
    return n_words, bits.reshape(-1, 4), np.concatenate([[0], np.cumsum(taken)]), ordered[first].astype(np.uint32)


def edit_distance(a: Sequence[str], b: Sequence[str]) -> int:
    """Levenshtein distance between words, with a column of the table held in the bits of two integers."""
    start, end = 0, 0
    short = min(len(a), len(b))
    while start < short and a[start] == b[start]:
        start += 1
    while end < short - start and a[-1 - end] == b[-1 - end]:
        end += 1
    a, b = a[start : len(a) - end], b[start : len(b) - end]
    if not a or not b:
        return len(a) + len(b)
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(a)) - 1, 1 << len(a) - 1
    up, down, score = full, 0, len(a)
    for c in b:
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        score += bool(right_up & top) - bool(right_down & top)
        right_up, right_down = (right_up << 1 | 1) & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
    return score


def similar(a: Sequence[str], b: Sequence[str], min_similarity: float = MIN_SIMILARITY) -> bool:
    """Whether one minus the edit distance over the longer length is at least ``min_similarity``."""
    longest = max(len(a), len(b))
    allowed = (1 - min_similarity) * longest + 1e-9
    # Words that the lines do not share in any order are at least as many edits.
    return longest - (Counter(a) & Counter(b)).total() <= allowed and edit_distance(a, b) <= allowed


def _parity_words(n_words: np.ndarray) -> np.ndarray:
    """How many times 64 parity bits are kept for lines of so many words."""
    return np.select([n_words <= most for most, _ in PARITY_WORDS], [kept for _, kept in PARITY_WORDS], 4)


def _folded(bits: np.ndarray, kept: int) -> np.ndarray:
    """Fewer parity bits of the same lines, each the parity of more words."""
    return np.bitwise_xor.reduce(bits.reshape(len(bits), -1, kept), axis=1)


def packed_bits(n_words: np.ndarray, bits: np.ndarray) -> list[bytes]:
    """Each line's parity bits, as many as its length needs."""
    sizes = _parity_words(n_words)
    folded = {kept: _folded(bits, kept) for kept in (1, 2, 4)}
    return [folded[kept][i].tobytes() for i, kept in enumerate(sizes.tolist())]


def _close(n_words: np.ndarray, packed: pa.ChunkedArray, min_similarity: float):
    """Rejects only pairs of lines that differ in too many words."""
    sizes = _parity_words(n_words)
    flat = np.frombuffer(b"".join(packed.to_pylist()), np.uint64)
    starts = np.cumsum(sizes) - sizes
    bits = np.zeros((len(sizes), 4), np.uint64)
    for k in range(4):
        has = sizes > k
        bits[has, k] = flat[starts[has] + k]
    levels = [(kept, _folded(bits, kept)) for kept in (1, 2, 4)]

    def compare(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        apart = np.abs(n_words[i] - n_words[j])
        allowed = _allowed(np.maximum(n_words[i], n_words[j]), min_similarity)
        close = apart <= allowed
        for kept, folded in levels:
            at = np.flatnonzero(close & (np.minimum(sizes[i], sizes[j]) >= kept))
            differing = np.bitwise_count(folded[i[at]] ^ folded[j[at]]).sum(axis=1)
            close[at] = differing <= 2 * allowed[at] - apart[at]
        return close

    return compare


def _too_long(n_words: np.ndarray, min_similarity: float):
    """Pairs whose second line is too long for the first; so are all longer ones."""
    return lambda i, j: n_words[j] - n_words[i] > _allowed(n_words[j], min_similarity)


def _long_lines(texts: list[bytes], min_words: int) -> list[tuple[int, int, bytes]]:
    """Text, number and normal form of every line that takes part."""
    return [(i, k, x) for i, text in enumerate(texts) for k, x in enumerate(normal_lines(text)) if x.count(b" ") >= min_words - 1 and x]


def _common_words(docs: DataFrame, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes and counts of the most common words of a sample; they only order the words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = bt.as_bytes(batch.column(0))
            for a, b in bt.blocks(texts):
                words, counts = np.unique(numbered_words([x for _, _, x in _long_lines(texts[a:b], min_words)])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], names=["word", "n"])

    found = docs.select("text").sample(SAMPLE_SHARE, seed=0).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    table = found.filter("n > 1").orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    words, counts = table.column(0).to_numpy().view(np.uint64), table.column(1).to_numpy()
    order = np.argsort(words)
    return words[order], np.minimum(counts[order], (1 << 15) - 1).astype(np.uint64)


def _line_table(docs: DataFrame, min_words: int, min_similarity: float) -> DataFrame:
    """Document id, number, hash, parity bits and keys of every line that takes part."""
    import xxhash

    names = ["id", "line_no", "line", "n_words", "bits", "keys"]
    common = _common_words(docs, min_words)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = bt.as_bytes(batch.column(1))
            for a, b in bt.blocks(texts):
                rows = _long_lines(texts[a:b], min_words)
                if not rows:
                    continue
                owners, numbers, lines = zip(*rows, strict=True)
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)).view(np.int64)
                n_words, bits, bounds, keys = line_keys(list(lines), common, min_similarity)
                columns = [batch.column(0).take(pa.array(np.array(owners) + a)), pa.array(numbers, pa.int32()), pa.array(hashes)]
                columns += [pa.array(n_words, pa.int32()), pa.array(packed_bits(n_words, bits), pa.binary())]
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys.view(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"id {docs.schema['id'].dataType.simpleString()}, line_no int, line long, n_words int, bits binary, keys array<int>"
    return docs.mapInArrow(read, schema)


def _close_groups(distinct: DataFrame, min_similarity: float) -> DataFrame:
    """Lines that are close under some key, with a ``group`` that is the same for the same set of lines."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, COMPARED_ROWS):
            keys, lines, n_words = (c.to_numpy() for c in table.columns[:3])
            close = _close(n_words, table.column(3), min_similarity)
            a, b = spanning_links(keys, close, beyond=_too_long(n_words, min_similarity))
            label = np.arange(len(keys))
            nodes, lowest = contracted(a, b)
            label[nodes] = lowest
            members = np.union1d(nodes, lowest)
            sums = np.zeros(len(keys), np.uint64)
            np.add.at(sums, label[members], bt.mix(lines[members].view(np.uint64)))
            groups = sums[label[members]].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array(lines[members])], names=["group", "line"])

    keyed = distinct.select(F.explode("at.keys").alias("key"), "line", "at.n_words", "at.bits")
    return keyed.repartition("key").sortWithinPartitions("key", "n_words").mapInArrow(mark, "group long, line long").distinct()


def _line_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Normal form of the wanted lines; each row of ``wanted`` names a document and lists its lines."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lines in zip(bt.as_bytes(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                found = normal_lines(text)
                columns = zip(*((x["part"], x["line"], x["n_words"], x["bits"], found[x["line_no"]].decode()) for x in lines), strict=True)
                kinds = pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.string()
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=["part", "line", "n_words", "bits", "text"])

    possible = with_possible_partner(docs, "id", wanted, "id", "possible").filter("possible")
    rows = possible.join(wanted, "id").select("text", "lines")
    return rows.mapInArrow(read, "part long, line long, n_words int, bits binary, text string")


def _confirmed_links(texts: DataFrame, min_similarity: float) -> DataFrame:
    """Links between lines of one part of a candidate group that are similar enough."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            parts, lines, n_words = (c.to_numpy() for c in table.columns[:3])
            close = _close(n_words, table.column(3), min_similarity)
            text = [t.split(" ") for t in table.column(4).to_pylist()]
            first, second = spanning_links(parts, close, lambda i, j: similar(text[i], text[j], min_similarity), _too_long(n_words, min_similarity))
            yield pa.RecordBatch.from_arrays([pa.array(lines[first]), pa.array(lines[second])], names=["a", "b"])

    return texts.repartition("part").sortWithinPartitions("part", "n_words").mapInArrow(link, "a long, b long")


def _candidates(lines: DataFrame, group_lines: int, min_similarity: float) -> DataFrame:
    """One occurrence of each different line that has a close one, for every part of a group that it is compared in."""
    keyed = lines.groupBy("line").agg(F.any_value(F.struct("n_words", "bits", "keys")).alias("at"))
    groups = stored(_close_groups(keyed, min_similarity), "close-lines")
    first = lines.groupBy("line").agg(F.min(F.struct("id", "line_no", "n_words", "bits")).alias("at"))
    labelled = first.join(groups, "line")
    sizes = labelled.groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    # Half a group's parts meet in each task, so that any two of its lines meet in one.
    shares = F.when(F.col("n") > group_lines, F.ceil(2 * F.col("n") / group_lines)).otherwise(1).cast("long")
    own = F.pmod("line", "shares")
    return (
        labelled.join(sizes, "group")
        .withColumn("shares", shares)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
        .withColumn("part", F.xxhash64("group", F.least(own, "other"), F.greatest(own, "other")))
        .select("at.id", F.struct("part", "line", "at.n_words", "at.bits", "at.line_no").alias("line"))
    )


def repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    group_lines: int = GROUP_LINES,
) -> DataFrame:
    """Per document that loses lines: its id and ``removed``, their numbers from 0."""
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.col("id").isNotNull())
    lines = stored(_line_table(source, min_words, min_similarity), "lines")
    wanted = stored(_candidates(lines, group_lines, min_similarity).groupBy("id").agg(F.collect_list("line").alias("lines")), "candidate-lines")
    links = _confirmed_links(_line_texts(source, wanted), min_similarity).distinct().checkpoint()
    groups = link_groups(links).withColumnsRenamed({"node": "line", "label": "group"})
    grouped = lines.join(groups, "line", "left").select("id", "line_no", F.coalesce("group", "line").alias("group"))
    first = grouped.groupBy("group").agg(F.min(F.struct("id", "line_no")).alias("first"), F.count(F.lit(1)).alias("n"))
    repeats = grouped.join(first.filter("n > 1"), "group").filter(F.struct("id", "line_no") != F.col("first"))
    return repeats.groupBy("id").agg(F.sort_array(F.collect_list("line_no")).alias("removed")).withColumnRenamed("id", id_col)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents with all their columns, their text without repeated lines, and ``n_removed_lines``."""
    removed = stored(repeated_lines(docs, id_col, text_col, **options), "removed-lines")
    removed = removed.select(F.col(id_col).alias("changed_id"), "removed")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marked = with_possible_partner(rows, "id", removed, "changed_id", "possible")
    kept = F.filter(F.split("text", "\n"), lambda x, i: ~F.array_contains("removed", i))
    changed = (
        marked.filter("possible")
        .join(removed, F.col("id") == F.col("changed_id"), "left")
        .withColumn("text", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .select("row", "text", F.coalesce(F.size("removed"), F.lit(0)).alias("n"))
    )
    both = marked.filter("not possible").select("row", "text", F.lit(0).alias("n")).unionByName(changed)
    others = [c for c in docs.columns if c != "n_removed_lines"]
    return both.select(*(F.col("text" if c == text_col else f"row.`{c}`").alias(c) for c in others), F.col("n").alias("n_removed_lines"))
