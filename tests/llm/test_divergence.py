"""Source divergence against counting every word of every document."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from cohortflow.llm.divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, value string, p string, key1 string"


def expected(rows: list[tuple], top: int = 200) -> set[tuple]:
    counts, seen = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((x or "" for x in row) for row in rows):
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(found)
        seen[lang].update(set(found))
    out = set()
    for lang in seen | {group[0]: 0 for group in counts}:
        kept = [t for t, n in seen[lang].items() if n >= 3]
        sources = {s: c for (l, s), c in counts.items() if l == lang}

        def p(c: Counter) -> dict[str, int]:
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        f = lambda p, q: (p - q) ** 2 // q
        whole = p(sum(sources.values(), Counter()))
        of = {s: p(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(sum(f(of[s][t], of[o][t]) for t in kept), o) for o in sources if o != s]
            terms = [(f(of[s][t], whole[t]), t) for t in kept if sources[s][t] and of[s][t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))
                out |= {(lang, s, part, item, value, n) for n, (value, item) in enumerate(ranked[: top if part == "term" else None], 1)}
    return out


def test_values_equal_counting_every_word(spark):
    rng = random.Random(1)
    word = lambda source: rng.choice(["über", "Ünd", "a", "B", "c's", "ñ🙂", "x1y", f"w{rng.randrange(9)}z{'q' * rng.randrange(8)}", "only" + source])
    rows = [(" ".join(word(s) for _ in range(rng.randrange(40))), lang, s) for lang in ("en", "de", None) for s in ("s1", "s2", "s3", "s4") for _ in range(12)]
    rows += [rows[5]] * 7 + [(rows[5][0], "en", s) for s in ("s2", "s9")]
    rows += [(None, "en", "silent"), ("", "fr", "alone"), ("rare words", "fr", None), (None, None, None), ("long " * 50_000, "en", "s1")]
    docs = spark.createDataFrame([(n, *row, "x", "x", "x", "x") for n, row in enumerate(rows)], SCHEMA)
    found = source_divergence(docs).collect()
    assert {tuple(r) for r in found} == expected(rows) and len(found) == len(expected(rows))
    few = source_divergence(docs, top_terms=2).collect()
    assert {tuple(r) for r in few} == expected(rows, 2)
    assert source_divergence(docs.limit(0)).count() == 0
