"""Quality rules from tokeniser fertility, beside simple counts of words, symbols and repeats.

A public subword vocabulary spells ordinary prose of its languages with few,
varied tokens. Text that is damaged, shouted, machine noise or endlessly repeated
shows in three measures: characters per token, the share of tokens that fall back
to single bytes, and the entropy of the token distribution. Each script has a band
for every measure; a text outside one of them is rejected.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from scan_catalog.llm.texts import TokenTable, flat_ids, free_name, held, per_text, with_text_fields

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
FIELDS = StructType(
    [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens")]
    + [StructField(n, DoubleType()) for n in ("chars_per_token", "fallback_share", "token_entropy")]
    + [StructField("script", StringType()), StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]
)


def repeated_window_words(numbers: np.ndarray) -> int:
    """Words inside three-word windows that occur at least twice, their first occurrence included."""
    if len(numbers) < 4:
        return 0
    if numbers.max() >> 21:  # three such numbers do not fit 64 bits, so pairs of words are numbered first
        _, pairs = np.unique(numbers[:-1] << 32 | numbers[1:], return_inverse=True)
        windows = pairs[:-1] << 32 | numbers[2:]
    else:
        windows = (numbers[:-2] << 42) | (numbers[1:-1] << 21) | numbers[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    if not again.any():
        return 0
    covered = np.zeros(len(numbers), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


@dataclass(frozen=True)
class Band:
    """Accepted range of the three measures for one script.

    ``chars_per_token`` counts letters and digits only, so tokens spent on symbols lower it.
    """

    chars_per_token: tuple[float, float]
    fallback_share: float
    token_entropy: float


#: Bands for a vocabulary of about 32,000 pieces made mostly from text in Latin and Cyrillic script.
BANDS = {
    "latin": Band((1.55, 12.0), 0.10, 4.5),
    "cyrillic": Band((1.2, 8.0), 0.15, 4.5),
    "greek": Band((0.6, 4.0), 0.30, 4.0),
    "han": Band((0.2, 2.0), 0.85, 4.0),
    "other": Band((0.2, 8.0), 0.95, 3.5),
}
#: First code point of each script's main letter blocks; what lies between named blocks is "other".
SCRIPT_STARTS = [(0x41, "latin"), (0x370, "greek"), (0x400, "cyrillic"), (0x530, "other"), (0x1E00, "latin"),
                 (0x1F00, "greek"), (0x2000, "other"), (0x3040, "han"), (0xA000, "other"), (0xF900, "han"), (0xFB00, "other")]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the rules: short or repetitive texts fail first, then the script's band decides."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: dict[str, Band] = field(default_factory=lambda: dict(BANDS))


def script_of(text: str) -> str:
    """The script that most characters outside the ASCII symbols belong to; Latin for plain ASCII."""
    if text.isascii():
        return "latin"
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    points = points[points >= 0x41]
    if not len(points):
        return "other"
    block = np.searchsorted([s for s, _ in SCRIPT_STARTS], points, side="right") - 1
    totals: dict[str, int] = {}
    for (_, name), n in zip(SCRIPT_STARTS, np.bincount(block, minlength=len(SCRIPT_STARTS)), strict=True):
        totals[name] = totals.get(name, 0) + int(n)
    return max(totals, key=totals.get)


def _entropy(tokens: np.ndarray) -> float:
    share = np.unique(tokens, return_counts=True)[1] / max(1, len(tokens))
    return float(-(share * np.log2(share)).sum())


def load_vocabulary(path: str) -> tuple[TokenTable, np.ndarray, np.ndarray]:
    """The table of encoded words; by token id: is it a byte, how many letters it has."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=path)
    is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
    letters = np.array([0 if b else sum(map(str.isalnum, pieces.id_to_piece(i))) for i, b in enumerate(is_byte)])
    return TokenTable(lambda words: flat_ids(pieces.encode([w.decode() for w in words], num_threads=1))), is_byte, letters


def start_measuring(vocabulary: str | None, rules: QualityRules):
    """The function that measures a list of texts in a task."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table, is_byte, letters = held(load_vocabulary, path)

    def measure(texts: list[str | None]) -> dict:
        raw = [(t or "").encode() for t in texts]
        words = [t.split() for t in raw]
        counts = np.array([len(w) for w in words])
        numbers = table.numbers([w for ws in words for w in ws])
        tokens, sizes = table.tokens(numbers)
        n_tokens = per_text(sizes, counts)
        out = {name: [] for name in FIELDS.names}
        out["n_words"], out["n_tokens"] = counts, n_tokens
        out["chars_per_token"] = per_text(letters[tokens], n_tokens) / np.maximum(n_tokens, 1)
        out["fallback_share"] = per_text(is_byte[tokens], n_tokens) / np.maximum(n_tokens, 1)
        word_end, token_end = 0, 0
        for i, text in enumerate(raw):
            word_end, token_end = word_end + counts[i], token_end + n_tokens[i]
            lines = [line for line in text.split(b"\n") if line.strip()] if b"\n" in text else []
            out["word_chars"].append(len(texts[i] or "") - sum(map(text.count, map(bytes, zip(SPACES)))))
            out["n_symbols"].append(sum(map(text.count, map(bytes, zip(SYMBOLS)))))
            out["n_dup_lines"].append(len(lines) - len(set(lines)))
            repeats = repeated_window_words(numbers[word_end - counts[i] : word_end])
            out["n_repeat_words"].append(repeats)
            out["token_entropy"].append(_entropy(tokens[token_end - n_tokens[i] : token_end]))
            out["script"].append(script_of(texts[i] or ""))
            failed = counts[i] < rules.min_words or 100 * repeats > rules.max_repeat_percent * counts[i]
            band = rules.bands.get(out["script"][-1], rules.bands["other"])
            low, high = band.chars_per_token
            out["base_failed"].append(bool(failed))
            out["kept"].append(
                not failed
                and bool(low <= out["chars_per_token"][i] <= high)
                and bool(out["fallback_share"][i] <= band.fallback_share)
                and out["token_entropy"][-1] >= band.token_entropy
            )
        table.rest()
        return out

    return measure


def with_quality(
    df: DataFrame, text: str = "text", out: str = "quality", vocabulary: str | None = None, rules: QualityRules | None = None
) -> DataFrame:
    """``df`` with a struct column ``out``: the counts, the measures and the verdict of each whole text.

    One pass without a shuffle. NULL and empty texts have no words and are not kept.
    Repeated rows are measured alike. ``vocabulary`` is the path of a SentencePiece
    model on every worker; by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    rules = rules or QualityRules()
    return with_text_fields(df, text, out, FIELDS, lambda: start_measuring(vocabulary, rules))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts, measures and verdict of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_quality(documents).select("doc_id", F.expr("quality.*"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules, with their own columns only."""
    out = free_name(docs, "quality")
    return with_quality(docs, out=out).where(F.col(out)["kept"]).drop(out)
