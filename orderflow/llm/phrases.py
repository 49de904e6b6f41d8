"""Phrases of two to four words that stand together more often than their parts would.

The corpus is read several times:

1. *Marks.* Hashes of all neighbouring words are counted, and those that reach the
   minimum count are marked in a bitmap whose size follows their number. A phrase can only be frequent
   if all pairs within it are, so a second reading counts and marks only such longer ones.
2. *Candidates.* Texts are dealt into many classes, and each frequent phrase is marked
   together with one class that holds it. Only texts of that class propose the phrase, with
   its words. Some rare ones are among them, as hashes share bits, but no frequent one is missing.
3. *Counts.* Candidates form double-array tries of at most ``TRIE_PHRASES`` phrases
   each. A trie is broadcast and all text positions walk through it at the same
   time, one word further at each level. The states that they reach are counted into one
   vector per task, and the vectors of all tasks are summed block by block. Further tries
   cost one more reading each.

Every language is on its own. A phrase does not cross punctuation or line ends.
Scores compare a phrase with the parts of its weakest cut, see ``score_phrases``.

Null and empty texts have no words, and a null language is ``und``. Repeated rows
count each time. Empty tables give no phrases. Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.llm import byte_text as bt
from orderflow.llm.storage import stored

MIN_COUNT = 30
MAX_WORDS = 4
ABSORBED_PERCENT = 80
TOP = 2000
TRIE_PHRASES = 2_000_000
MARK_BITS = range(26, 31)
MARK_ROOM = 64
RADIX_BITS = 8
RADIX = 1 << RADIX_BITS
CLASSES = 1 << 16
HELD_HASHES = 2_000_000
COUNT_BLOCK = 512

_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_WORD_COLUMNS = [f"w{i}" for i in range(1, MAX_WORDS + 1)]


@dataclass
class Text:
    """Words of a block: hashes that hold the language, and how many further words of its piece follow each one, and the class of its text."""

    hashes: np.ndarray
    follow: np.ndarray
    words: bt.Words
    classes: np.ndarray


def read_block(texts: list[bytes], langs: list[str]) -> Text:
    words = bt.split_words([t.lower() for t in texts], bt.word_table(b" \t" + _PIECE_ENDS))
    names = sorted(set(langs))
    marks = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names], np.uint64)
    numbers = dict(zip(names, range(len(names)), strict=True))
    lang = np.fromiter(map(numbers.__getitem__, langs), np.int64, len(langs))
    hashes = bt.mix(words.hashes() ^ marks[lang[words.owners()]]) | np.uint64(1)  # never 0, which stands for no word
    ends = np.cumsum(bt.word_table(_PIECE_ENDS)[words.data] == 0)
    piece = ends[words.starts] if len(hashes) else np.zeros(0, np.int64)
    last = np.searchsorted(piece, piece, "right") - 1
    classes = np.array([zlib.crc32(t) % CLASSES for t in texts], np.int32)[words.owners()]
    return Text(hashes.view(np.int64), last - np.arange(len(hashes)), words, classes)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Text, list[str]]]:
    for batch in batches:
        texts, langs = bt.as_bytes(batch.column(0)), batch.column(1).to_pylist()
        for a, b in bt.blocks(texts):
            yield read_block(texts[a:b], langs[a:b]), langs[a:b]


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(61 - (len(marks) - 1).bit_length())).astype(np.int64)
    return (marks[place >> 3] >> (place & 7) & 1).astype(bool)


def with_class(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    return bt.mix(hashes + classes.astype(np.uint64))


def runs(text: Text, marks: np.ndarray | None, known: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, first words, hashes) of all runs from two words on whose own shorter runs of up to ``known`` words are marked."""
    h = text.hashes.view(np.uint64)
    at = np.flatnonzero(text.follow > 0)
    total = bt.mix(h[at] * np.uint64(bt.BASE) + h[at + 1])
    for length in range(2, MAX_WORDS + 1):
        yield length, at, total
        good = np.zeros(len(h) + 1, bool)
        good[at[is_marked(marks, total)] if length <= known else at] = True
        more = good[at] & good[at + 1] & (text.follow[at] >= length)
        at = at[more]
        total = bt.mix(total[more] * np.uint64(bt.BASE) + h[at + length])


def frequent_runs(source: DataFrame, min_count: int, marks: np.ndarray | None = None) -> DataFrame:
    """(lang, run, n, class) for hashes of frequent runs: of pairs, or of longer ones if ``marks`` tells the frequent pairs.

    Beside pairs, a null ``run`` counts all words of ``lang``.
    """
    shared = source.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        held: list[np.ndarray] = []
        classes: list[np.ndarray] = []
        totals: dict[str, int] = {}

        def rows(langs: list, hashes: pa.Array, n: np.ndarray, of: pa.Array) -> pa.RecordBatch:
            columns = [pa.array(langs, pa.string()), hashes, pa.array(n, pa.int64()), of]
            return pa.RecordBatch.from_arrays(columns, names=["lang", "run", "n", "class"])

        def flush() -> pa.RecordBatch:
            hashes, first, n = np.unique(np.concatenate(held), return_index=True, return_counts=True)
            of = np.concatenate(classes)[first]
            held.clear()
            classes.clear()
            return rows([None] * len(hashes), pa.array(hashes.view(np.int64)), n, pa.array(of))

        for text, langs in _blocks(batches):
            for length, at, hashes in runs(text, marks, 2):
                if marks is None or length > 2:
                    held.append(hashes)
                    classes.append(text.classes[at])
                if marks is None:
                    break
            for lang, n in zip(langs, np.diff(text.words.bounds).tolist(), strict=True):
                totals[lang] = totals.get(lang, 0) + n
            if sum(map(len, held)) > HELD_HASHES:
                yield flush()
        if held:
            yield flush()
        if marks is None:
            n = np.array(list(totals.values()), np.int64)
            yield rows(list(totals), pa.nulls(len(totals), pa.int64()), n, pa.nulls(len(totals), pa.int32()))

    runs_found = source.mapInArrow(count, "lang string, run long, n long, class int")
    counted = runs_found.groupBy("lang", "run").agg(F.sum("n").alias("n"), F.min("class").alias("class"))
    return counted.filter(F.col("run").isNull() | (F.col("n") >= min_count))


def mark_bits(pairs: int) -> int:
    """Bits of a hash that a bitmap tells apart, so that it has ``MARK_ROOM`` places for each pair, within ``MARK_BITS``.

    A full bitmap would let rare phrases through, which must all be counted.
    """
    return min(max((MARK_ROOM * pairs).bit_length(), MARK_BITS[0]), MARK_BITS[-1])


def mark(frequent: DataFrame, bits: int) -> np.ndarray:
    """A bitmap over the first ``bits`` bits of the hashes of frequent runs, alone and together with their class."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run = batch.column(0).to_numpy().view(np.uint64)
            both = np.concatenate([run, with_class(run, batch.column(1).to_numpy())])
            yield pa.RecordBatch.from_arrays([pa.array((both >> np.uint64(64 - bits)).astype(np.int64) + 1)], names=["place"])

    places = frequent.filter(F.col("run").isNotNull()).select("run", "class").mapInArrow(hashes, "place long")
    maps = places.groupBy(F.bitmap_bucket_number("place").alias("number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    out = np.zeros((1 << bits) // 8, np.uint8)
    for number, part in maps.toLocalIterator():
        out[(number - 1) * len(part) : number * len(part)] = np.frombuffer(part, np.uint8)
    return out


def propose(source: DataFrame, marks: np.ndarray) -> DataFrame:
    """(w1 to w4, lang, phrase): all different phrases that are marked with their shorter runs, and the words of pairs."""
    shared = source.sparkSession.sparkContext.broadcast(marks)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, langs in _blocks(batches):
            h = text.hashes.view(np.uint64)
            single = np.zeros(len(h) + 1, bool)
            parts = []
            for length, at, total in runs(text, shared.value, MAX_WORDS):
                good = is_marked(shared.value, total) & is_marked(shared.value, with_class(total, text.classes[at]))
                parts.append((at[good], np.full(good.sum(), length), total[good]))
                if length == 2:
                    single[at[good]] = single[at[good] + 1] = True
            words = np.flatnonzero(single)
            parts.append((words, np.ones(len(words), np.int64), h[words]))
            at, length, total = (np.concatenate(x) for x in zip(*parts, strict=True))
            total, first = np.unique(total, return_index=True)
            at, length = at[first], length[first]
            if not len(at):
                continue
            columns = [np.where(k < length, text.hashes[np.minimum(at + k, len(h) - 1)], 0) for k in range(MAX_WORDS)]
            starts, ends, raw = text.words.starts[at].tolist(), text.words.ends[at + length - 1].tolist(), text.words.data.tobytes()
            phrases = [raw[a:b].replace(b"\t", b" ").split(b" ") for a, b in zip(starts, ends, strict=True)]
            phrases = pa.array([b" ".join(filter(None, p)).decode() for p in phrases], pa.string())
            owners = pa.array([langs[o] for o in text.words.owners()[at].tolist()], pa.string())
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns), owners, phrases], names=[*_WORD_COLUMNS, "lang", "phrase"])

    schema = ", ".join(f"{c} long" for c in _WORD_COLUMNS) + ", lang string, phrase string"
    return source.mapInArrow(find, schema).dropDuplicates(_WORD_COLUMNS)


@dataclass
class Trie:
    """A double-array trie over words written as ``digits`` numbers below ``RADIX``.

    ``words`` are sorted word hashes, and a word is written as its position among them.
    From state s, digit d leads to t = base[s] + d if check[t] == s; state 0 is the root.
    ``phrase`` is the number of the phrase that ends in a state, or -1.
    """

    words: np.ndarray
    digits: int
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray

    def walk(self, text: Text) -> Iterator[np.ndarray]:
        """States that end a phrase, for all positions of the text, one level after the other."""
        if not len(self.words) or not len(text.hashes):
            return
        numbers = np.minimum(np.searchsorted(self.words, text.hashes), len(self.words) - 1)
        known = self.words[numbers] == text.hashes
        at = np.arange(len(numbers))
        state = np.zeros(len(at), np.int64)
        for level in range(MAX_WORDS):
            more = (text.follow[at] >= level) if level else known
            more = more & known[np.minimum(at + level, len(known) - 1)]
            at, state = at[more], state[more]
            number = numbers[at + level]
            for k in reversed(range(self.digits)):
                after = self.base[state] + (number >> k * RADIX_BITS) % RADIX
                found = self.check[after] == state
                at, number, state = at[found], number[found], after[found]
            yield state[self.phrase[state] >= 0]


def build_trie(phrases: np.ndarray, numbers: np.ndarray) -> Trie:
    """The trie of ``phrases``, rows of up to four word hashes filled up with 0."""
    words = np.unique(phrases[phrases != 0])
    digits = max(1, -(-(len(words) - 1).bit_length() // RADIX_BITS))
    node = np.zeros(len(phrases), np.int64)
    parents, symbols, count = [], [], 1
    for k in range(phrases.shape[1]):
        deep = np.flatnonzero(phrases[:, k])
        number = np.searchsorted(words, phrases[deep, k])
        for d in reversed(range(digits)):
            pairs, inverse = np.unique(node[deep] * RADIX + (number >> d * RADIX_BITS) % RADIX, return_inverse=True)
            parents.append(pairs // RADIX)
            symbols.append(pairs % RADIX)
            node[deep] = count + inverse
            count += len(pairs)
    parent, symbol = (np.concatenate(x) for x in (parents, symbols))
    slot = np.concatenate([np.zeros(1, np.int64), _place_nodes(parent, symbol)])
    size = int(slot.max()) + RADIX + 1
    base, check, phrase = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    base[slot[parent]] = slot[1:] - symbol
    check[slot[1:]] = slot[parent]
    phrase[slot[node]] = numbers
    return Trie(words, digits, base, check, phrase)


def _place_nodes(parent: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """A slot from 1 on for each node, so that a parent's children lie as far apart as their symbols.

    Parents with many children choose first. Whoever meets a taken slot tries again, and at last gets new room at the end.
    """
    r = np.random.default_rng(0)
    _, owner, children = np.unique(parent, return_inverse=True, return_counts=True)
    taken = np.zeros(2 * len(parent) + 2 * RADIX, bool)
    slots = np.zeros(len(parent), np.int64)
    for least in (64, 16, 4, 1):
        nodes = np.flatnonzero((children[owner] >= least) & (slots == 0))
        for _ in range(30):
            tried = r.integers(1, len(taken) - RADIX, len(children))[owner[nodes]] + symbol[nodes]
            order = np.argsort(tried, kind="stable")
            clash = taken[tried]
            clash[order[1:]] |= tried[order[1:]] == tried[order[:-1]]
            failed = np.zeros(len(children), bool)
            failed[owner[nodes[clash]]] = True
            again = failed[owner[nodes]]
            slots[nodes[~again]] = tried[~again]
            taken[tried[~again]] = True
            nodes = nodes[again]
            if not len(nodes):
                break
        families, place = np.unique(owner[nodes], return_inverse=True)
        slots[nodes] = len(taken) + place * RADIX + symbol[nodes]
        taken = np.concatenate([taken, np.zeros(len(families) * RADIX, bool)])
        taken[slots[nodes]] = True
    return slots


def count_phrases(source: DataFrame, candidates: DataFrame, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``candidates`` with ``number`` and how often each occurs, ``n``."""
    shards = max(1, -(-candidates.count() // trie_phrases))
    shard = F.pmod(F.xxhash64(*_WORD_COLUMNS), F.lit(shards))
    out = None
    for i in range(shards):
        rows = candidates.filter(shard == i).select(*_WORD_COLUMNS, "number").toArrow()
        numbers = rows.column("number").to_numpy()
        phrases = np.empty((len(numbers), MAX_WORDS), np.int64)
        for k, name in enumerate(_WORD_COLUMNS):
            phrases[:, k] = rows.column(name).to_numpy()
        del rows
        trie = build_trie(phrases, np.arange(len(numbers), dtype=np.int32))
        found = stored(_trie_counts(source, trie, numbers), "phrase-counts")
        out = found if out is None else out.unionByName(found)
    return candidates.join(out, "number")


def _trie_counts(source: DataFrame, trie: Trie, numbers: np.ndarray) -> DataFrame:
    """(number, n) of the trie's phrases that occur. Tasks send their counts in blocks, not phrase by phrase."""
    shared = source.sparkSession.sparkContext.broadcast((trie, numbers))
    blocks = -(-len(numbers) // COUNT_BLOCK)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, _ = shared.value
        total = np.zeros(blocks * COUNT_BLOCK, np.int64)
        held: list[np.ndarray] = []
        for text, _ in _blocks(batches):
            held += trie.walk(text)
            if sum(map(len, held)) > HELD_HASHES:
                total += np.bincount(trie.phrase[np.concatenate(held)], minlength=len(total))
                held.clear()
        if held:
            total += np.bincount(trie.phrase[np.concatenate(held)], minlength=len(total))
        total = total.reshape(blocks, COUNT_BLOCK)
        used = np.flatnonzero(total.any(axis=1))
        counts = pa.array([total[block].tobytes() for block in used.tolist()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(used), counts], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((blocks, COUNT_BLOCK), np.int64)
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[block] += np.frombuffer(counts.as_buffer(), np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(shared.value[1][used]), pa.array(total.ravel()[used])], names=["number", "n"])

    counted = source.mapInArrow(count, "block long, counts binary").repartition("block")
    return counted.mapInArrow(add, "number long, n long")


def score_phrases(counts: DataFrame, min_count: int, absorbed_percent: int) -> DataFrame:
    """Candidates with counts a, l and r and their score, without those that longer ones absorb.

    Cutting a phrase with a occurrences gives two parts with l and r. Its score is
    2000000 * a / (l + r), rounded down, at the cut where that is lowest, the earliest of equals.
    A phrase is absorbed by a longer one around it that has ``absorbed_percent`` of its occurrences.
    """
    words = F.filter(F.array(*_WORD_COLUMNS), lambda w: w != 0)
    frequent = stored(counts.filter(F.col("n") >= min_count).select("lang", "phrase", words.alias("words"), "n"), "frequent-phrases")
    longer = frequent.filter(F.size("words") > 1)
    size = F.size("words")

    parts = frequent.select(F.col("words").alias("part"), F.col("n").alias("part_n"))
    cuts = longer.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    left, right = F.slice("words", 1, F.col("k")), F.slice("words", F.col("k") + 1, size - F.col("k"))
    cuts = cuts.withColumns({"left": left, "right": right})
    cuts = cuts.join(parts.withColumnsRenamed({"part": "left", "part_n": "l"}), "left")
    cuts = cuts.join(parts.withColumnsRenamed({"part": "right", "part_n": "r"}), "right")
    score = F.expr("(cast(a as decimal(19,0)) * 2000000) div cast(l + r as decimal(19,0))")
    best = cuts.groupBy("words").agg(
        F.first("lang").alias("lang"), F.first("phrase").alias("phrase"), F.first("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    )

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda start: F.slice("words", start, n))))
    inside = longer.filter(size > 2).select(F.explode(inner).alias("words"), F.col("n").alias("around"))
    around = inside.groupBy("words").agg(F.max("around").alias("around"))
    absorbed = F.coalesce(100 * F.col("around") >= absorbed_percent * F.col("a"), F.lit(False))
    return best.join(around, "words", "left").filter(~absorbed).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    min_count: int = MIN_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT,
    top: int = TOP,
    trie_phrases: int = TRIE_PHRASES,
) -> DataFrame:
    """The ``top`` phrases of each language by score, with all words of the language as ``n``."""
    source = docs.select(F.col(text_col).alias("text"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"))
    pairs = stored(frequent_runs(source, min_count), "frequent-pairs")
    bits = mark_bits(pairs.count())
    marks = mark(pairs, bits)
    marks |= mark(frequent_runs(source, min_count, marks), bits)
    candidates = propose(source, marks).withColumn("number", F.monotonically_increasing_id())
    counts = count_phrases(source, stored(candidates, "phrase-candidates"), trie_phrases)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(counts, min_count, absorbed_percent).withColumn("rank", F.row_number().over(order))
    totals = pairs.filter(F.col("run").isNull()).select("lang", "n")
    return ranked.filter(F.col("rank") <= top).join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
