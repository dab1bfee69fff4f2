"""Toxic texts by a lexicon that also catches misspelled terms and weighs the context of each hit.

A bounded labelled sample tells which word beginnings occur in toxic texts and
hardly elsewhere; together with a short general list they form the lexicon. Its trie
is intersected with a Levenshtein automaton of distance one, whose states are built
when first needed and shared by all words. A hit between quotation marks or behind a
word of reporting counts apart from open abuse. A logistic model turns the counts
into a score; its prior says what each kind of hit means until labels say otherwise.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from scan_catalog.llm.texts import free_name, with_text_fields

#: Common English insults: a start where labels are few. Terms that labels contradict are left out.
GENERAL_TERMS = ("idiot", "moron", "stupid", "loser", "scum", "trash", "worthless", "pathetic", "disgusting", "clown",
                 "imbecile", "vermin", "bastard", "asshole", "bitch", "fuck", "retard", "slut", "whore")
#: General terms that more often mean no offence. One of them alone does not make a text toxic, nor does a word like them.
EVERYDAY_TERMS = ("clown", "loser", "trash")
QUOTES = "\"'“”„«»‘’"
REPORTING = frozenset("said says called calls term word words quote quoted phrase insult slur means".split())
SHORTEST, LONGEST, LONG = 4, 10, 8
#: English endings, as the general terms are English.
ENDINGS = ("s", "es", "ed", "er", "ers", "ing", "ish", "ic", "ity", "ly", "y", "ness")
#: The trie node of words that began with a misspelled long term.
BEGUN = 1
EXACT, MISSPELLED, EVERYDAY = 1, 2, 3
#: Ordinary words one letter from a general term. No word that begins like one of them is taken for a misspelled term.
ORDINARY_WORDS = frozenset(
    "batch birch botch bustard butch clon crown idiom laser loner looser lose lover lower moon moran mormon morn moro morton "
    "regard reward thrash trish vermis where whole whorl whose wore".split()
)
#: Prior mean of the intercept and of one open, misspelled, everyday and quoted hit. Many clean texts pull the intercept
#: below -6, and one open or misspelled hit must still outweigh it.
PRIOR = np.array([-4.0, 8.0, 8.0, 3.5, 2.5])


class FuzzyLexicon:
    """Intersection of the lexicon's trie with the Levenshtein automaton, determinised on demand.

    A state is a set of (trie node, edits so far); a letter in place of the edits is the
    one that must follow to complete a swap. A general term, alone or with an English
    ending, and any word that begins with another term are exact hits; a word one edit away from a term of at least five letters is a misspelled
    one, if the first letter is right and the word does not begin with one of
    ``ordinary``. An English ending may follow a misspelled general term, and anything at
    all a misspelled term of ``LONG`` letters or more.
    """

    def __init__(self, terms: list[str], exact_only: frozenset[str] = frozenset(), ordinary: frozenset[str] = frozenset()):
        self.ordinary = ordinary
        self.children: list[dict[str, int]] = [{}, {}]
        self.ends: list[int] = [0, MISSPELLED]
        self.long: set[int] = set()
        self.whole: set[int] = set()
        general = [t for t in terms if t in GENERAL_TERMS]
        self.stems = self if len(general) == len(terms) else FuzzyLexicon(general, exact_only)
        for term in terms:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.ends.append(0)
                node = self.children[node][c]
            self.ends[node] = EXACT if len(term) < 5 or term in exact_only or term in EVERYDAY_TERMS else MISSPELLED
            if term in GENERAL_TERMS:
                self.whole.add(node)
            if len(term) >= LONG and self.ends[node] == MISSPELLED:
                self.long.add(node)
        self.start = self._state(frozenset({(0, 0)}))

    def _state(self, pairs: frozenset) -> dict:
        """Moves by letter, filled on demand, with the verdicts of the state under 0 and 1."""
        open_ends = any(edits == 0 and self.ends[node] and node not in self.whole for node, edits in pairs)
        near = any(self.ends[node] == MISSPELLED for node, edits in pairs if edits == 1)
        return {0: open_ends, 1: near, 2: pairs}

    def _move(self, state: dict, letter: str) -> dict | None:
        pairs = set()
        for node, edits in state[2]:
            if isinstance(edits, str):
                if letter == edits:
                    pairs.add((node, 1))
                continue
            after = self.children[node]
            if letter in after:
                pairs.add((after[letter], edits))
            if not edits and node:
                pairs.add((node, 1))  # a letter too many
                for skipped, other in after.items():
                    pairs.add((other, 1))  # a wrong letter
                    if letter in self.children[other]:
                        pairs.add((self.children[other][letter], 1))  # a letter left out
                        pairs.add((self.children[other][letter], skipped))  # or yet to come
        if any(edits == 1 and node in self.long for node, edits in pairs) or (BEGUN, 1) in state[2]:
            pairs.add((BEGUN, 1))
        known = self.__dict__.setdefault("known", {})
        key = frozenset(pairs)
        if key and key not in known:
            known[key] = self._state(key)
        state[letter] = known.get(key)
        return state[letter]

    def _whole(self, word: str) -> int:
        """The kind of a word without regard to endings and ordinary words."""
        state = self.start
        for letter in word:
            state = state[letter] if letter in state else self._move(state, letter)
            if state is None:
                return 0
            if state[0]:
                return EXACT
        if any(edits == 0 and node in self.whole for node, edits in state[2]):
            return EXACT
        # The last letter of a term may be missing.
        missing = any(e == 0 and any(self.ends[c] == MISSPELLED for c in self.children[n].values()) for n, e in state[2])
        return MISSPELLED if len(word) >= 4 and (state[1] or missing) else 0

    def kind(self, word: str) -> int:
        """EXACT, MISSPELLED, EVERYDAY or 0."""
        kind = self._whole(word)
        if kind != EXACT and word.endswith(ENDINGS):
            stems = {self.stems._whole(word[: -len(e)]) for e in ENDINGS if word.endswith(e)} | {kind}
            kind = EXACT if EXACT in stems else max(stems)
        if kind == EXACT and word.startswith(EVERYDAY_TERMS):
            return EVERYDAY
        if kind == MISSPELLED and any(word[:k] in self.ordinary for k in range(4, len(word) + 1)):
            return 0
        return kind


class WordKinds(dict):
    """The kind of hit of each word seen, with its punctuation stripped."""

    def __init__(self, lexicon: FuzzyLexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        bare = word if word.isalpha() else "".join(c for c in word if c.isalpha() or c.isdigit())
        kind = self[word] = self.lexicon.kind(bare)
        return kind


def hit_counts(text: str | None, kinds: WordKinds, window: int = 4) -> tuple[int, int, int, int]:
    """Open, misspelled, everyday and quoted hits of a text.

    A hit is quoted if a quotation mark opens within ``window`` words before it (or at
    the word itself) and one closes within as many after it, or if a word of reporting
    stands right before it.
    """
    words = (text or "").lower().split()
    found = list(map(kinds.__getitem__, words))
    if not any(found):
        return 0, 0, 0, 0
    counts = [0, 0, 0, 0]
    for i, kind in enumerate(found):
        if kind:
            opened = any(w[0] in QUOTES for w in words[max(0, i - window) : i + 1])
            closed = any(w.rstrip(".,;:!?")[-1:] in tuple(QUOTES) for w in words[i : i + window + 1])
            reported = i > 0 and words[i - 1].strip(QUOTES + ",:") in REPORTING
            counts[3 if opened and closed or reported else kind - 1] += 1
    return tuple(counts)


def learn_terms(toxic: list[set[str]], clean: list[set[str]], most_clean: float = 0.002) -> list[str]:
    """Word beginnings that together cover the toxic texts and are in at most ``most_clean`` of the clean ones.

    The beginning that covers most texts not yet covered is taken first, the longest of
    equals, until the next would add fewer than two or a thousandth of the texts. So words that merely repeat in
    copies of one text add nothing once that text is covered.
    """

    def beginnings(words: set[str]) -> set[str]:
        return {w[:k] for w in words for k in range(SHORTEST, min(len(w), LONGEST) + 1)}

    where = defaultdict(set)
    for i, words in enumerate(toxic):
        for term in beginnings(words):
            where[term].add(i)
    least = max(2, len(toxic) // 1000)
    where = {t: docs for t, docs in where.items() if len(docs) >= least}
    hits = dict.fromkeys(where, 0)
    for words in clean:
        for term in beginnings(words) & where.keys():
            hits[term] += 1
    limit = most_clean * len(clean)
    left = {t: docs for t, docs in where.items() if hits[t] <= limit and len(docs) * len(clean) > 20 * hits[t] * len(toxic)}
    terms = []
    while left:
        best = max(left, key=lambda t: (len(left[t]), len(t), t))
        covered = left.pop(best)
        if len(covered) < least:
            break
        terms.append(best)
        left = {t: rest for t, docs in left.items() if len(rest := docs - covered) >= least}
    return terms


@dataclass
class ToxicityModel:
    terms: list[str]
    exact_only: frozenset[str]
    weights: np.ndarray
    ordinary: frozenset[str] = ORDINARY_WORDS

    def start(self) -> WordKinds:
        return WordKinds(FuzzyLexicon(self.terms, self.exact_only, self.ordinary))

    def score(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + np.log2(1 + counts) @ self.weights[1:])))


def fit_toxicity(texts: list[str], labels: list[int], prior_weight: float = 1.0) -> ToxicityModel:
    """Learn the lexicon and the weights from labelled texts; with none, the general list and the prior stay."""
    words = [{w for w in map(lambda w: w.strip(".,;:!?()[]" + QUOTES), t.lower().split()) if w.isalpha()} for t in texts]
    toxic, clean = ([w for w, y in zip(words, labels, strict=True) if y == v] for v in (1, 0))
    contradicted = {t for t in GENERAL_TERMS if sum(any(w.startswith(t) for w in ws) for ws in clean) > 0.002 * len(clean) + 1}
    learned = learn_terms(toxic, clean)
    terms = sorted({*learned, *(t for t in GENERAL_TERMS if t not in contradicted)})
    # A learned term whose misspellings are words of clean texts is matched exactly; near a general term only those words are spared.
    usual = set().union(*clean) if clean else set()
    near = {t: {w for w in usual if kind(w) == MISSPELLED} for t in terms for kind in [FuzzyLexicon([t]).kind]}
    exact_only = frozenset(t for t in terms if near[t] and t not in GENERAL_TERMS)
    ordinary = ORDINARY_WORDS.union(*(near[t] for t in terms if t in GENERAL_TERMS))
    model = ToxicityModel(terms, exact_only, PRIOR.copy(), ordinary)
    if texts:
        kinds = model.start()
        x = np.log2(1 + np.array([hit_counts(t, kinds) for t in texts], float))
        x, y = np.column_stack([np.ones(len(x)), x]), np.array(labels, float)
        for _ in range(30):  # Newton steps to the most likely weights under the prior
            p = 1 / (1 + np.exp(-x @ model.weights))
            slope = x.T @ (p - y) + prior_weight * (model.weights - PRIOR)
            curve = (x * (p * (1 - p))[:, None]).T @ x + prior_weight * np.eye(len(PRIOR))
            model.weights -= np.linalg.solve(curve, slope)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, usable: Column, per_class: int = 2000, most_chars: int = 20_000) -> DataFrame:
    """At most ``per_class`` texts (text, toxic) of either label, chosen by a hash of their ids.

    Only rows where ``usable`` holds and texts of up to ``most_chars`` characters are
    learned from. Of several labels of one document the highest counts.
    """
    marked = labels.where(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Each task keeps its own first rows, so no task sees all labels of one kind.
    clean, toxic = (marked.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for kind in ("toxic <= 0", "toxic > 0"))
    chosen = clean.unionByName(toxic)
    short = docs.where(F.length("text") <= most_chars).select("doc_id", "text")
    return short.join(F.broadcast(chosen), "doc_id").select("text", "toxic")  # at most 2 * per_class rows


def with_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", out: str = "toxicity") -> DataFrame:
    """``df`` with a struct column ``out`` (score, predicted) from each whole text; NULL and empty texts have no hits."""

    def start():
        kinds = model.start()

        def measure(texts: list[str | None]) -> dict:
            scores = model.score(np.array([hit_counts(t, kinds) for t in texts], float))
            if len(kinds) > 800_000:
                kinds.clear()
            return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

        return measure

    return with_text_fields(df, text, out, StructType([StructField("score", DoubleType()), StructField("predicted", IntegerType())]), start)


def held_out_fifth() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learned_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """The model fitted on the labelled ``docs`` outside the held-out fifth."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    sample = labelled_sample(docs, labels, ~held_out_fifth()).collect()
    return fit_toxicity([r.text for r in sample], [int(r.toxic > 0) for r in sample])


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = learned_model(spark, documents, tables_dir)
    rows = documents.withColumn("held_out", held_out_fifth())
    return with_toxicity(rows, model).select("doc_id", "held_out", F.expr("toxicity.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents whose score is below one half, with their own columns only."""
    out = free_name(docs, "toxicity")
    scored = with_toxicity(docs, learned_model(spark, docs, tables_dir), out=out)
    return scored.where(F.col(out)["predicted"] == 0).drop(out)
