"""Audits of filters and sources against plain Python versions, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from scan_catalog.llm import filter_audit, source_audit

WORDS = [f"{a}{b}" for a in ("river", "Stone", "çeviri", "漢字", "GATE", "wall") for b in "abcdefgh"]


def made_up_texts(seed, count):
    pick = random.Random(seed)
    texts = [None, "", " \n\t ", "one", "#", "UPPER CASE ONLY", "x" * 50_000, "same words " * 200, "word-by_word 12a3b"]
    while len(texts) < count:
        words = [pick.choice(WORDS) + pick.choice(["", "", "x", "y", "z", "Q"]) for _ in range(pick.choice([5, 99, 100, 130]))]
        texts.append(pick.choice([" ", "  ", "\n"]).join(words) + pick.choice(["", "", " & more"]))
    return texts + pick.choices(texts, k=count // 3)


@pytest.fixture(scope="module")
def rows():
    """Documents with repeated texts, repeated rows and NULLs; ids differ unless the whole row repeats."""
    pick = random.Random(4)
    made = [(i, t, pick.choice(["en", "de", "", None]), pick.choice(["a", "b", "c", "ä", None])) for i, t in enumerate(made_up_texts(4, 60))]
    pick.shuffle(made)
    return [*made, made[0], made[1], (None, "one", "en", "a"), (None, "one", "en", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The same with a column that clashes with one the operators make."""
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, lang string, source string, failed int")


def failed_filters(rows):
    owners = defaultdict(list)
    for i, text, *_ in rows:
        if i is not None:
            owners[text or ""].append(i)
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": i is not None and min(owners[text]) < i,
        }
        yield "".join(f for f in "ABCDE" if fails[f])


def test_filters_run_in_every_order_remove_what_a_plain_run_removes(spark, docs, rows):
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 60, 2)] + [(0, 1, 0), (None, 1, 1)]
    good = {i for i, q, _ in labels if q == 1} - {None}
    toxic = {i for i, _, t in labels if t} - {None}
    judged = spark.createDataFrame([(i, q, int(t)) for i, q, t in labels], "doc_id long, quality int, toxic int")
    expected = defaultdict(lambda: [0] * 6)
    removed_in_all = Counter()
    for (i, _, lang, _), failed in zip(rows, failed_filters(rows), strict=True):
        for order in map("".join, permutations("ABCDE")):
            here = True
            for step, name in enumerate(order, 1):
                fails = name in failed
                removed = here and fails
                happened = [here and not fails, removed, fails and not here, failed == name, removed and i in good, removed and i in toxic]
                row = expected[lang or "", order, step]
                row[:] = [a + b for a, b in zip(row, happened, strict=True)]
                removed_in_all[lang or "", name] += removed
                here = here and not fails
    found = filter_audit.filter_interactions(filter_audit.failure_cells(docs, judged), "ABCDE").collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == {
        (part, order, step): [*counts, removed_in_all[part, order[step - 1]]] for (part, order, step), counts in expected.items()
    }
    assert len(found) == 3 * 120 * 5


def term_share(n, size, terms):
    return 1 + 1_000_000_000 * (n + 1) // (size + terms)


def plain_divergence(rows, n_terms):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        groups = {s: c for (one, s), c in counts.items() if one == lang}
        size = {s: sum(c[t] for t in kept) for s, c in groups.items()}
        shares = {s: {t: term_share(c[t], size[s], len(kept)) for t in kept} for s, c in groups.items()}
        together = {t: term_share(sum(c[t] for c in groups.values()), sum(size.values()), len(kept)) for t in kept}
        mine = shares[source]
        pairs = [(sum((mine[t] - q[t]) ** 2 // q[t] for t in kept), s) for s, q in shares.items() if s != source]
        typical = [((mine[t] - together[t]) ** 2 // together[t], t) for t in kept if own[t] and mine[t] > together[t]]
        for part, found in (("pair", pairs), ("term", typical)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            for rank, (value, item) in enumerate(found if part == "pair" else found[:n_terms], 1):
                yield lang, source, part, item, value, rank


def test_distances_between_sources_equal_plain_sums(docs, rows):
    found = [tuple(r) for r in source_audit.source_divergence(docs, n_terms=20).collect()]
    assert sorted(found) == sorted(plain_divergence(rows, 20))


def test_small_blocks_give_the_same_distances(docs):
    kept = source_audit.kept_terms(source_audit.term_counts(docs, rows=10)).cache()
    sizes = source_audit.group_sizes(docs, kept).cache()
    whole, cut = (source_audit.pair_distances(kept, sizes, *blocks).collect() for blocks in ((32, 20_000), (2, 7)))
    assert sorted(whole) == sorted(cut)


def test_empty_tables_give_no_rows(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    none = docs.limit(0)
    assert filter_audit.filter_interactions(filter_audit.failure_cells(none, labels), "ABCDE").count() == 0
    assert source_audit.source_divergence(none).count() == 0
