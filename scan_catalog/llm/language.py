"""Language of texts by string kernels: which n-grams two texts share, whatever their counts.

The blended-spectrum presence kernel of two texts is the mean, over n-gram lengths,
of the shared n-grams divided by the root of both numbers of n-grams. A bounded
sample of labelled excerpts gives the landmarks; Nyström features against them feed
one kernel ridge regression for each language against the rest. Since kernel values
are dot products of scaled presence vectors, landmarks and coefficients fold into
one weight for each n-gram and language, and texts are scored by matrix products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from scan_catalog.llm.texts import with_text_fields

LENGTHS = (1, 2, 3)
BLOCK = 2000


def gram_codes(data: np.ndarray, n: int) -> np.ndarray:
    """The n-grams at each byte as numbers."""
    codes = data[: len(data) - n + 1].astype(np.int32)
    for k in range(1, n):
        codes = codes << 8 | data[k : len(data) - n + 1 + k]
    return codes


@dataclass
class KernelModel:
    """``grams``: for each length the known n-grams; ``weights``: a row for each of them, a column for each language."""

    languages: list[str]
    grams: list[np.ndarray]
    weights: np.ndarray

    def prepare(self) -> KernelModel:
        """Tables from an n-gram's code to its column, -1 if unknown; built once in each task."""
        self.tables, start = [], 0
        for n, known in zip(LENGTHS, self.grams, strict=True):
            table = np.full(1 << 8 * n, -1, np.int32)
            table[known] = np.arange(start, start + len(known))
            start += len(known)
            self.tables.append(table)
        return self

    def presence(self, blocks: list[np.ndarray]) -> np.ndarray:
        """Scaled presence vectors, one row for each block of bytes."""
        out = np.zeros((len(blocks), sum(map(len, self.grams)) + 1), np.float32)
        start = 0
        for n, known, table in zip(LENGTHS, self.grams, self.tables, strict=True):
            for row, block in zip(out, blocks, strict=True):
                if len(block) >= n:
                    row[table[gram_codes(block, n)]] = 1
            part = out[:, start : start + len(known)]
            part /= np.sqrt(np.maximum(part.sum(axis=1, keepdims=True), 1) * len(LENGTHS))
            out[:, -1] = 0
            start += len(known)
        return out[:, :-1]

    def scores(self, texts: list[str]) -> np.ndarray:
        """Mean score of each text's blocks for each language, about -1 to 1."""
        blocks, owner = [], []
        for i, text in enumerate(texts):
            data = np.frombuffer(text.lower().encode(), np.uint8)
            own = np.array_split(data, max(1, round(len(data) / BLOCK)))
            blocks += own
            owner += [i] * len(own)
        total = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(blocks), 256):
            np.add.at(total, owner[start : start + 256], self.presence(blocks[start : start + 256]) @ self.weights)
        return total / np.bincount(owner, minlength=len(texts))[:, None]


def fit_kernel_model(texts: list[str], labels: list[str], landmarks: int = 300, ridge: float = 1e-2, seen: int = 3) -> KernelModel:
    """Fit on labelled excerpts; n-grams of fewer than ``seen`` excerpts are left out."""
    blocks = [np.frombuffer(t.lower().encode(), np.uint8) for t in texts]
    grams = []
    for n in LENGTHS:
        codes = [np.unique(gram_codes(b, n)) for b in blocks if len(b) >= n]
        found, times = np.unique(np.concatenate(codes or [np.zeros(0, np.int32)]), return_counts=True)
        grams.append(found[times >= min(seen, len(texts))])
    languages = sorted(set(labels))
    model = KernelModel(languages, grams, np.zeros((sum(map(len, grams)), len(languages)), np.float32)).prepare()
    features = model.presence(blocks).astype(np.float64)
    chosen = features[np.linspace(0, len(features) - 1, min(landmarks, len(features))).astype(int)]
    values, vectors = np.linalg.eigh(chosen @ chosen.T)
    solid = values > 1e-8 * values.max()
    root = vectors[:, solid] / np.sqrt(values[solid])  # landmark kernel to the power -1/2
    nystroem = features @ chosen.T @ root
    wanted = np.where(np.array(labels)[:, None] == np.array(languages), 1.0, -1.0)
    balance = 1 / (wanted > 0).sum(axis=0)[np.argmax(wanted, axis=1)]  # each language weighs alike
    balanced = nystroem * (balance / balance.mean())[:, None]
    solved = np.linalg.solve(balanced.T @ nystroem + ridge * np.eye(nystroem.shape[1]), balanced.T @ wanted)
    model.weights = (chosen.T @ root @ solved).astype(np.float32)
    return KernelModel(languages, grams, model.weights)


def labelled_excerpts(docs: DataFrame, per_language: int = 500, chars: int = BLOCK) -> DataFrame:
    """At most ``per_language`` rows (text, lang), each a stretch of ``chars`` characters from anywhere in its text.

    Different texts are chosen by their hash, so neither copies nor the order of the
    input change the sample. Only hashes are ranked; excerpts are cut for the chosen texts.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("chance"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("chance"))
    chosen = rows.select("lang", "chance").distinct().withColumn("n", first).where(F.col("n") <= per_language).drop("n")
    begin = F.pmod("chance", F.greatest(F.length("text") - chars, F.lit(0)) + 1).cast("int") + 1
    found = rows.join(F.broadcast(chosen), ["lang", "chance"])  # per_language short rows for each language
    excerpts = found.select("lang", "chance", F.substring("text", begin, F.lit(chars)).alias("text"))
    return excerpts.groupBy("lang", "chance").agg(F.min("text").alias("text")).select("text", "lang")


def with_language(df: DataFrame, model: KernelModel | None, text: str = "text", out: str = "language") -> DataFrame:
    """``df`` with a struct column ``out`` (lang_pred, score) from each whole text.

    NULL texts and texts without a letter are ``und`` with score 0, as is every text
    when there is no model.
    """

    def start():
        ready = model.prepare() if model else None

        def predict(texts: list[str | None]) -> dict:
            names, scores = ["und"] * len(texts), [0.0] * len(texts)
            known = [i for i, t in enumerate(texts) if ready and t and any(map(str.isalpha, t))]
            if known:
                found = ready.scores([texts[i] for i in known])
                for i, row in zip(known, found, strict=True):
                    best = int(np.argmax(row))
                    names[i], scores[i] = ready.languages[best], float(np.clip((row[best] + 1) / 2, 0, 1))
            return {"lang_pred": names, "score": scores}

        return predict

    return with_text_fields(df, text, out, StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]), start)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    sample = sorted(labelled_excerpts(documents.where(~held_out)).collect(), key=lambda r: (r.lang, r.text))
    model = fit_kernel_model([r.text for r in sample], [r.lang for r in sample]) if sample else None
    rows = documents.select("doc_id", "text", held_out.alias("held_out"))
    return with_language(rows, model).select("doc_id", "held_out", F.expr("language.*"))
