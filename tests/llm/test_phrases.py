"""Phrases against a plain count on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from orderflow.llm import phrases


def plain_phrases(docs, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in docs:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    good = {p: n for p, n in counts.items() if n >= min_count and len(p) > 2}
    rows = []
    for (lang, *words), a in good.items():
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        around = [n for (other, *w), n in good.items() if other == lang and len(w) > len(words)
                  and any(w[i : i + len(words)] == words for i in range(len(w)))]
        if all(100 * n < 80 * a for n in around):
            rows.append((lang, -score, -a, " ".join(words).encode(), left, right))
    out = set()
    for lang in totals:
        best = sorted(r for r in rows if r[0] == lang)[:top]
        out |= {(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (_, s, a, p, left, right) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize(("trie_phrases", "top"), [(phrases.TRIE_PHRASES, 2000), (40, 7)])
def test_phrases_match_a_plain_count(spark, trie_phrases, top):
    r = random.Random(9)
    words = ["the", "The", "of", "É", "é", "x y", "new", "york", "city", "a-b", "'s"] + [f"w{i}" for i in range(30)]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " "]
    docs = []
    for _ in range(150):
        parts = r.choices(words, k=r.choice([0, 1, 4, 80])) + ["New", "York", "city", "hall"] * r.choice([0, 1, 2])
        docs.append(("".join(w + r.choice(ends) for w in parts), r.choice(["en", "de", None])))
    docs += [(None, "en"), ("", None), (" .. ", "en"), ("the the " * 3000, "en"), ("of " * 40, "fr")]
    frame = spark.createDataFrame([(t, lang, "x") for t, lang in docs], "text string, lang string, phrase string").repartition(4)
    found = phrases.collocations(frame, min_count=5, top=top, trie_phrases=trie_phrases).collect()
    assert {tuple(x) for x in found} == plain_phrases(docs, 5, top)


def test_empty_table_has_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_trie_holds_exactly_its_phrases():
    r = np.random.default_rng(2)
    rows = {tuple(x[: r.integers(1, 5)]) for x in r.integers(1, 60, (3000, 4)).tolist()}
    rows |= {x[:k] for x in rows for k in range(1, 5)}
    table = np.array([x + (0,) * (4 - len(x)) for x in sorted(rows)], np.int64)
    trie = phrases.build_trie(table, np.arange(len(table), dtype=np.int32))
    hashes = r.integers(1, 70, 5000)
    text = phrases.Text(hashes, np.arange(5000)[::-1], None, None)
    found = Counter(trie.phrase[np.concatenate(list(trie.walk(text)))].tolist())
    expected = Counter(tuple(hashes[i : i + k].tolist()) for k in range(1, 5) for i in range(5001 - k))
    assert found == {i: expected[x] for i, x in enumerate(sorted(rows)) if expected[x]}


def test_the_bitmap_has_room_for_all_frequent_pairs(spark):
    assert all(1 << phrases.mark_bits(pairs) > 64 * pairs for pairs in (0, 300_000, 5_000_000, 15_000_000))
    hashes = np.random.default_rng(2).integers(-(1 << 63), 1 << 63, 4000)
    frequent = spark.createDataFrame([(int(h), 0) for h in hashes[:2000]], "run long, class int")
    for bits in (26, 28):
        found = phrases.is_marked(phrases.mark(frequent, bits), hashes.view(np.uint64))
        assert found[:2000].all() and found[2000:].mean() < 0.01
