"""Secrets in texts, found by one automaton for all rules in a single pass over the bytes.

The forward automaton tells where some rule's match can end. From there a backward
automaton of that rule finds the leftmost start after the rule's last match, and a
forward one the longest end, so matches of a rule are leftmost, longest and never
overlap. Matches of different rules may.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from scan_catalog.llm.automaton import compile_rules, parse, turned
from scan_catalog.llm.texts import free_name, held, with_text_fields


@dataclass(frozen=True)
class Rule:
    """A match counts if it has ``least`` bytes, or, with ``assigns``, if the value behind its separator has them.

    Long runs are asked for here and not as ``{40,}`` in the pattern: overlapping
    counted runs would multiply the states of the automaton. For the same reason ``rest``,
    a plain expression that must follow a match and belongs to it, stands apart.
    """

    kind: str
    pattern: str
    least: int = 0
    assigns: bool = False
    rest: str = ""


#: What follows BEGIN in a private key, to its last line. Where that is missing, the lines of key text after the first.
PRIVATE_KEY = (
    r"[A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:[^-]*(?:-(?!----)[^-]*)*-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:\\r|\\n|\s)+[A-Za-z0-9+/=]{24,})*)"
)
#: The first three are general; the others are published formats of access tokens and keys.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]+""", 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN ", rest=PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9\-]+", 15),
    Rule("google", r"AIza[A-Za-z0-9_\-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+", 40),
    Rule("secret_key", r"secret_access_key|SECRET_ACCESS_KEY|[sS]ecretAccessKey", rest=r"""["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=\-]{12,}"""),
)
SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])


class Scanner:
    """The compiled rules. ``spans`` gives (rule number, start, end) in bytes."""

    def __init__(self, rules: tuple[Rule, ...]):
        trees = [parse(r.pattern, ignore_case=r.assigns) for r in rules]
        self.rules = rules
        self.rests = [re.compile(r.rest.encode()) for r in rules]
        self.all = compile_rules(trees, anywhere=True)[0]
        self.forward = [compile_rules([t], anywhere=False)[0] for t in trees]
        self.backward = [compile_rules([turned(t)], anywhere=False)[0] for t in trees]

    def _match(self, rule: int, data: bytes, last: int, least: int) -> tuple[int, int] | None:
        """The match of a rule that has a possible end after byte ``last`` and starts at ``least`` or later."""
        row, start = self.backward[rule], -1
        for i in range(last, least - 1, -1):
            row = row[data[i]]
            if row is None:
                break
            if row[256]:
                start = i
        if start < 0:
            return None
        row, end = self.forward[rule], last + 1
        for i in range(start, len(data)):
            row = row[data[i]]
            if row is None:
                break
            if row[256]:
                end = i + 1
        return start, end

    def _counts(self, rule: int, data: bytes, start: int, end: int) -> bool:
        least = self.rules[rule].least
        if not self.rules[rule].assigns:
            return end - start >= least
        # The value is what follows the first separator, its spaces and its quote.
        first = min(i for i in (data.find(b":", start, end), data.find(b"=", start, end)) if i >= 0)
        value = data[first + 1 : end].lstrip(b" ")
        return len(value[1:] if value[:1] in (b'"', b"'") else value) >= least

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        found, free = [], [0] * len(self.rules)
        row = self.all
        for i, byte in enumerate(data):
            row = row[byte]
            if row[256]:
                for rule in row[256]:
                    if i >= free[rule] and (match := self._match(rule, data, i, free[rule])):
                        free[rule] = match[1]
                        if self._counts(rule, data, *match) and (rest := self.rests[rule].match(data, match[1])):
                            free[rule] = rest.end()
                            found.append((rule, match[0], rest.end()))
        return sorted(found, key=lambda m: (m[1], m[0]))


def find_secrets(texts: list[str | None], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[str, int, int]]]:
    """For each text its matches as (kind, start, end) in characters, by start, then in the order of the rules."""
    scan = held(Scanner, rules).spans
    out = []
    for text in texts:
        data = (text or "").encode()
        spans = scan(data)
        if spans and len(data) != len(text):
            spans = [(r, len(data[:a].decode()), len(data[:b].decode())) for r, a, b in spans]
        out.append([(rules[r].kind, a, b) for r, a, b in spans])
    return out


def with_secrets(df: DataFrame, text: str = "text", out: str = "secrets", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``df`` with an array column ``out`` of the spans found in each whole text; NULL and empty texts have none."""

    def start():
        def spans(texts: list[str | None]) -> dict:
            return {"spans": [[{"kind": k, "start": a, "end": b} for k, a, b in own] for own in find_secrets(texts, rules)]}

        return spans

    found = with_text_fields(df, text, out, StructType([StructField("spans", ArrayType(SPAN))]), start)
    return found.withColumn(out, F.col(f"`{out}`.spans"))


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest and the list of secrets in every document."""
    base = [r.kind for r in RULES[:3]]
    fields = StructType([*[StructField(f"n_{k}", LongType()) for k in base], *[StructField(n, StringType()) for n in ("base_sha256", "spans")]])

    def start():
        def report(texts: list[str | None]) -> dict:
            found = find_secrets(texts)
            general = [[s for s in own if s[0] in base] for own in found]
            out = {f"n_{k}": [sum(s[0] == k for s in own) for own in general] for k in base}
            out["base_sha256"] = [hashlib.sha256(_listed(own).encode()).hexdigest() for own in general]
            return out | {"spans": [_listed(own) for own in found]}

        return report

    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_text_fields(documents, "text", "found", fields, start).select("doc_id", F.expr("found.*"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in angle brackets; no document goes.

    Overlapping matches are masked as one, named for the first. ``n_chars``, where
    present, follows the new text.
    """

    def start():
        def masked(texts: list[str | None]) -> dict:
            out = []
            for text, spans in zip(texts, find_secrets(texts), strict=True):
                parts, at = [], 0
                for kind, begin, end in spans:
                    if begin >= at:
                        parts += [text[at:begin], f"<{kind}>"]
                    at = max(at, end)
                out.append(text if not spans else "".join(parts) + text[at:])
            return {"text": out}

        return masked

    out = free_name(docs, "masked")
    clean = with_text_fields(docs, "text", out, StructType([StructField("text", StringType())]), start)
    clean = clean.withColumn("text", F.col(out)["text"]).drop(out)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean
