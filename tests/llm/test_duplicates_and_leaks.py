"""Near-duplicate groups and benchmark contamination against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from odd_rows import ODD_TEXTS, documents

from cohortflow.llm.decontaminate import BenchmarkIndex, Shingles, contaminated_documents, item_radius, without_contamination
from cohortflow.llm.simhash import fingerprint_links, keep_one_of_each_group, near_duplicates, simhash


def brute_groups(prints: dict[int, int], radius: int = 4) -> dict[int, int]:
    group = {n: n for n in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                low = min(group[a], group[b])
                if (prints[a] ^ prints[b]).bit_count() <= radius and (group[a], group[b]) != (low, low):
                    group[a] = group[b] = low
                    changed = True
    return group


def test_groups_equal_brute_force(spark):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(500)]
    base = [" ".join(rng.choices(words, k=200)) for _ in range(12)]
    texts = ODD_TEXTS + base + [b.replace(" ", "  ", 3).upper() for b in base[:4]] + [b + " end" for b in base[:6]]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()}
    assert found == brute_groups({n: simhash(t) for n, t in enumerate(texts)})
    kept = keep_one_of_each_group(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == set(found.values())
    assert kept.columns == documents(spark, texts).columns


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(3)
    a, b, c, d = (" ".join(rng.choices([f"w{n}" for n in range(500)], k=200)) for _ in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (2, b), (None, c), (None, c), (3, d), (3, d + " end")]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 4
    assert {(r.doc_id, r.text.removesuffix(" end")) for r in kept} == {(1, a), (2, b), (None, c), (3, d)}


def test_many_small_tiles_lose_no_link(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**63, 150, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 4, False)) for _ in base], np.uint64)
    prints = {n: int(p) for n, p in enumerate(np.unique(np.concatenate([base, base ^ flips])))}
    rows = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints.values()], "fingerprint long")
    group = {p: p for p in prints.values()}
    for a, b in fingerprint_links(rows, tile_rows=3).collect():
        a, b = a % 2**64, b % 2**64
        low, high = sorted((group[a], group[b]))
        group = {p: low if g == high else g for p, g in group.items()}
    expected = brute_groups(prints)
    same = lambda groups: sorted(Counter(groups.values()).values())  # the sizes of all groups
    assert same(group) == same(expected)


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).limit(0)
    assert near_duplicates(empty).count() == 0
    assert contaminated_documents(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_leaks_are_found_and_clean_texts_stay(spark):
    rng = random.Random(4)
    words = [f"w{n}" for n in range(3000)]
    items = [(n, " ".join(rng.choices(words, k=k))) for n, k in enumerate((3, 20, 40, 60, 60))] + [(8, None), (9, " ")]
    noise = lambda k: " ".join(rng.choices(words, k=k))  # text of k random words
    edited = items[3][1].split()
    edited[30] = "changed"
    texts = ODD_TEXTS + [noise(50) + "\n" + items[1][1].upper() + " " + noise(9), items[2][1], " ".join(edited) + " " + noise(70), noise(300), noise(5) + " " + items[0][1], " ".join(items[4][1].split()[:30])]
    at = len(ODD_TEXTS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated_documents(documents(spark, texts), benchmark)
    assert {(r.doc_id, r.item_id, r.first_word) for r in found.collect()} == {(at, 1, 50), (at + 1, 2, 0), (at + 2, 3, 0), (at + 4, 0, 5)}
    kept = without_contamination(documents(spark, texts), benchmark)
    assert sorted({r.doc_id for r in kept.collect()}) == [n for n in range(len(texts)) if n not in (at, at + 1, at + 2, at + 4)]


def test_similarity_equals_comparing_all_windows():
    rng = random.Random(5)
    items = [(n, " ".join(rng.choices("abcdefgh", k=12))) for n in range(20)]
    index = BenchmarkIndex(items, radius=64)
    for _ in range(40):
        text = " ".join(rng.choices("abcdefgh", k=10) + items[rng.randrange(20)][1].split() + rng.choices("abcdefgh", k=10))
        doc = Shingles(text)
        cut = doc.cut(0, doc.count)
        best = {}
        for item in index.items:
            shared = [(Counter(cut[a : a + item.size]) & item.shingles).total() for a in range(len(cut) - item.size + 1)]
            best[item.item_id] = max(s / (2 * item.size - s) for s in shared)
        assert {m["item_id"]: m["similarity"] for m in index.matches(text)} == {n: s for n, s in best.items() if s >= 0.8}


def test_items_with_repeated_shingles_are_found_when_these_change():
    rng = random.Random(6)
    words = [f"w{n}" for n in range(5000)]
    lost = 0
    for n in range(300):
        # an item made up for the test repeats one word, and the text has another in its place
        before, after = rng.choices(words, k=60), rng.choices(words, k=60)
        repeats = rng.randint(9, 10)
        item = " ".join(before + ["la"] * repeats + after)
        text = " ".join(before + ["do"] * repeats + after)
        index = BenchmarkIndex([(n, item)])
        window = Shingles(text)
        shared = (Counter(window.cut(0, window.count)) & index.items[0].shingles).total()
        assert shared / (2 * window.count - shared) >= 0.8
        lost += not index.matches(text)
    assert lost == 0


def test_radius_grows_with_repeats_alone():
    assert item_radius(Counter({n: 1 for n in range(46)})) <= 20
    assert 28 <= item_radius(Counter({0: 5} | {n: 1 for n in range(1, 42)})) <= 34
    assert item_radius(Counter({0: 1})) == 0
