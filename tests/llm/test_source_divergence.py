"""The source audit against a version that compares every term with every other. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerwise.llm import source_divergence
from ledgerwise.llm.source_divergence import PARTS, audit_sources

LOWER = {c: c + 32 for c in range(65, 91)}


def by_hand(rows, top):
    used, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        used[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    found = set()
    for (lang, source), own in used.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        others = {s: c for (of, s), c in used.items() if of == lang}
        whole = sum(others.values(), Counter())

        def share(counts, term):
            return 1 + PARTS * (counts[term] + 1) // (sum(counts[t] for t in kept) + len(kept))

        def apart(term, counts):
            q = share(counts, term)
            return (share(own, term) - q) ** 2 // q

        parts = {
            "pair": [(s, sum(apart(t, c) for t in kept)) for s, c in others.items() if s != source],
            "term": [(t, apart(t, whole)) for t in kept if own[t] and share(own, t) > share(whole, t)],
        }
        for part, values in parts.items():
            values.sort(key=lambda v: (-v[1], v[0].encode()))
            found |= {(lang, source, part, *v, i) for i, v in enumerate(values[: top if part == "term" else None], 1)}
    return found


@pytest.mark.parametrize("top", [3, 200])
def test_audit_matches_brute_force(spark, monkeypatch, top):
    monkeypatch.setattr(source_divergence, "MOST_CELLS", 16)
    rng = random.Random(top)
    words = ["the", "The", "été", "ÉTÉ", "ß", "中文", "a1b", "x-y", *["".join(rng.choices("abcd", k=3)) for _ in range(60)]]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["s1", "s1", "s1", "s2", "ü", None]),
             " ".join(rng.choices(words[: rng.choice([8, 68])], k=rng.randint(0, 30)))) for _ in range(300)]
    rows += [("en", "silent", None), ("en", "digits", "12 !"), ("de", "alone", "ein wort"), ("es", "a", "uno"), ("es", "b", "dos"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as term", "2 as n", "3 as rank")
    found = audit_sources(docs.repartition(5), top).collect()
    assert {tuple(r) for r in found} == by_hand(rows, top) and len({tuple(r) for r in found}) == len(found)
    assert audit_sources(docs.limit(0)).count() == 0
