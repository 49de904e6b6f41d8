"""Fingerprints, benchmark search, quality, languages and packing on small made-up texts."""

import os
import random
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from orderflow.llm import decontaminate, language, packing, quality, simhash
from orderflow.operators.components import connected_components


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The a  b\tC d.\ne É é F a b"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == expected
    assert simhash.fingerprint(b" \n") == 0
    assert simhash.fingerprint(b"One two") == xxhash.xxh64_intdigest(b"one two", 42)


def flipped(value, bits):
    for b in bits:
        value ^= 1 << int(b)
    return value - (1 << 64) if value >> 63 == 1 else value


def test_prints_up_to_four_bits_apart_share_a_key():
    r = np.random.default_rng(1)
    a = r.integers(0, 2**63, 3000, dtype=np.int64)
    b = np.array([flipped(int(x), r.choice(64, r.integers(0, 5), replace=False)) for x in a], np.int64)
    pairs = [set(zip(*(x.tolist() for x in simhash.golay_keys(p)), strict=True)) for p in (a, b)]
    assert {i for _, i in pairs[0] & pairs[1]} == set(range(len(a)))


@pytest.mark.parametrize("max_bucket", [20_000, 0])
def test_links_give_the_components_of_all_close_pairs(spark, max_bucket):
    r = np.random.default_rng(3)
    prints = [int(x) for x in r.integers(0, 2**63, 10)]
    while len(prints) < 60:
        prints.append(flipped(prints[r.integers(len(prints))], r.choice(64, r.integers(1, 7), replace=False)))
    p = np.array(prints, np.int64)
    close = np.array([[((a ^ b) & (1 << 64) - 1).bit_count() <= 4 for b in prints] for a in prints])
    expected = np.arange(len(p))
    for _ in range(len(p)):
        expected = np.array([expected[row].min() for row in close])
    links = simhash._bucket_links(spark.createDataFrame([(x,) for x in prints], "print long"), 4, max_bucket)
    found = links.filter("b is not null")
    if max_bucket == 0:
        found = found.union(simhash._midpoint_links(links.filter("b is null").selectExpr("a as print").distinct(), 4))
    labels = {x.node: x.label for x in connected_components(found, "a", "b").collect()}
    groups = [labels.get(x, x) for x in prints]
    assert len(set(zip(groups, expected.tolist(), strict=True))) == len(set(groups)) == len(set(expected.tolist()))


def test_component_is_the_smallest_reachable_document(spark):
    docs = [(7, None), (3, ""), (5, "one two three four five"), (9, "ONE two  three four five"), (8, "other words stand here now")]
    found = simhash.near_duplicates(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, label int"))
    assert {x.doc_id: x.component_id for x in found.collect()} == {7: 3, 3: 3, 5: 5, 9: 5, 8: 8}


WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_search(docs, items, size=10):
    patterns = []
    for item, text in items:
        words = WORD.findall((text or "").encode().lower())
        n = min(size, len(words))
        patterns += [(item, words[i : i + n]) for i in range(len(words) - n + 1) if n]
    out = {}
    for key, text in docs:
        words = WORD.findall((text or "").encode().lower())
        places = [(item, i, len(p)) for item, p in patterns for i in range(len(words) - len(p) + 1) if words[i : i + len(p)] == p]
        hit = {i + k for _, i, n in places for k in range(n)}
        out[key] = (len(words), len(hit), sorted({str(item) for item, *_ in places}))
    return out


@pytest.mark.parametrize("max_patterns", [500_000, 3])
def test_benchmark_search_matches_plain_search(spark, max_patterns):
    r = random.Random(3)
    words = ["a", "B", "c", "Dé", "7"]
    items = [(i, " ".join(r.choices(words, k=r.choice([2, 3, 9, 10, 12, 14])))) for i in range(8)]
    items += [(3, "a, B"), (99, None), (98, "--"), (97, "zz")]
    docs = [(i, "\n".join(r.choices(words, k=r.choice([0, 1, 3, 20, 400])))) for i in range(40)]
    docs += [(100, None), (101, "!!"), (102, f"q {items[5][1]} zz")]
    found = decontaminate.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
        max_patterns=max_patterns,
    ).withColumn("n_hit", decontaminate.hit_words())
    assert {x.doc_id: (x.n_words, x.n_hit, x["items"]) for x in found.collect()} == plain_search(docs, items)


def test_quality_measures_and_verdicts(spark):
    r = random.Random(4)
    good = [" ".join(r.choices([f"word{i}" for i in range(40)], k=60)) for _ in range(60)]
    bad = [" ".join(r.choices([f"junk{i}" for i in range(40)], k=60)) for _ in range(20)]
    odd = [None, "", "too short", "a b c d e f g h " * 10, "#x $é\n#x $é\n  \n  "]
    docs = list(enumerate(good + bad + odd))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)] + [(70, 0, None)], "doc_id long, quality int, toxic int")
    found = {x.doc_id: x for x in quality.quality_rules(frame, labels).collect()}
    assert [i for i in range(80) if found[i].kept] == list(range(60))
    last = found[84]
    assert (last.n_words, last.word_chars, last.n_symbols, last.n_dup_lines, last.n_repeat_words) == (4, 8, 4, 1, 0)
    assert (found[83].n_words, found[83].n_repeat_words, found[83].base_failed) == (80, 80, True)
    assert all(found[i].base_failed and not found[i].kept for i in range(80, 85))
    assert found[80].n_words == found[81].n_words == 0


def test_languages_are_told_apart_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit(docs.filter("doc_id % 4 != 1"), per_language=100)
    rows = language.predict(docs.filter("doc_id % 4 = 1").select("doc_id", "text"), model).join(docs, "doc_id").collect()
    assert sum(x.lang_pred == x.lang for x in rows) >= 0.97 * len(rows)
    assert all(0 <= x.score <= 1 for x in rows)
    odd = spark.createDataFrame([(1, None), (2, "12 !?"), (3, "")], "doc_id long, text string")
    assert {(x.lang_pred, x.score) for x in language.predict(odd, model).collect()} == {("und", 0.0)}


def test_no_language_is_learned_from_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    found = language.predict(docs, language.fit(empty)).collect()
    assert {(x.doc_id, x.lang_pred, x.score) for x in found} == {(1, "und", 0.0), (2, "und", 0.0)}


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_table_gives_the_ids_of_the_tokenizer(spark, sf001):
    texts = [x.text for x in spark.read.parquet(f"{sf001}/documents.parquet").limit(200).collect()]
    texts += ["", "  ", "I'll don't\x1c y é é ́a ΑΣ Σ. x<|endoftext|>y", "İstanbul ǅ 12345 ½ \t\r\n a_b 's's"]
    ours, own = packing.WordTokenizer(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    for text in texts:
        assert ours.encode(text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_every_character_has_the_ids_of_the_tokenizer():
    ours, own = packing.WordTokenizer(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    points = [c for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(points), 4096):
        text = " ".join(f"A{chr(c)}b" for c in points[i : i + 4096])
        assert ours.encode(text).tolist() == own.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("shard_pieces", [packing.SHARD_PIECES, 7])
def test_pieces_fill_sequences_without_gaps(spark, shard_pieces):
    r = random.Random(6)
    docs = [(i, " ".join(["word"] * r.choice([0, 1, 3, 9, 20, 31, 45, 130]))) for i in range(400)] + [(900, None)]
    pieces = packing.token_pieces(spark.createDataFrame(docs, "doc_id long, text string"), tokenizer_file(), capacity=64)
    packed = packing.pack(pieces.cache(), ["doc_id", "piece"], capacity=64, shard_pieces=shard_pieces).collect()
    assert len(packed) == pieces.count()
    bins = {}
    for x in packed:
        bins.setdefault(x.sequence_id, []).append((x.offset, x.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(bins) <= 1.02 * sum(x.length for x in packed) / 64 + 1


def test_large_pieces_go_at_most_two_to_a_bin():
    plan = packing.plan_bins({60: 5, 50: 4, 40: 7, 10: 6}, 100)
    large = [b + i for length, _, n, b, _ in plan.itertuples(index=False) if length > 33 for i in range(n)]
    assert max(large.count(b) for b in large) == 2
    assert len(set(large)) == 8
