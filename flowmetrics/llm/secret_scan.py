"""Find credentials in texts: known shapes, and strings too random to be words.

Known shapes are assignments to a credential's name, access-key ids and long
hexadecimal runs. Beyond those, each long run of key characters is a candidate:
a window slides over it, the counts of its characters change by one in and one
out, and the Shannon entropy they give is compared with the threshold of the
window's character class. Long words reach the entropy of random letters, so
letters count only if their pairs are rarer than those of words. An allow list
removes what is random by design but no secret. Known shapes are never removed.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmetrics.llm.text import each, spare_name, utf8

#: Names whose assignment is a finding, tested before the pattern is run.
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
#: Words, paths and slugs, with a short number at most.
WORDS = re.compile(rb"([A-Za-z]+(?:[-_/][A-Za-z]+)*)[-_/]?[0-9]{0,4}")
#: Parts between separators.
PART = re.compile(rb"[A-Za-z0-9]+")
#: Letters, each with those that often follow it in English, French, German or Spanish words.
FOLLOWERS = (
    "abcdefghilmnoprstuvyz baeijlouy cacehiklortu dabdehinorstu eabcdefghilmnopqrstuvwxyz faefilortu gaeiknostu habehilnorstw iabcdefghilmnoprstvz "
    "jaeu kelnrst labdefilostuyz mabeimopu nabcdefghiklmnoprstuvwz obcdfhilmnoprstuvw paefiloprty qu rabdefghiklmnorstuwyz sabcehiloprstuy "
    "tabehilnorstuwyz uabcdegilmnoprstx vaeio waehio xcept yenopst zuw"
)
#: Frequent pairs, and neighbours in the alphabet, which is often written out.
PAIRS = {(group[0] + after).encode() for group in FOLLOWERS.split() for after in group[1:]} | {bytes([x, x + 1]) for x in range(97, 122)}
KINDS = ("assign", "access", "hex", "entropy")


@dataclass(frozen=True)
class EntropyRules:
    """Window length, least bits a character by class, the share of frequent letter pairs that words have, and patterns of whole candidates that are no secrets.

    The least bits of digits and letters are those that 99 of 100 random windows reach.
    """

    window: int = 20
    least_bits: dict[str, float] = field(default_factory=lambda: {"digits": 2.5, "hex": 3.0, "letters": 3.2, "mixed": 3.8})
    word_pairs: float = 0.65
    allow: tuple[str, ...] = (
        r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
        r"([-_=+/]|(?<![0-9])[0-9]{1,19}(?![0-9]))+",  # rules, dates and numbers shorter than a window
    )


def _character_class(counts: dict[int, int]) -> str:
    digits = letters = beyond_hex = False
    for code in counts:
        if 48 <= code <= 57:
            digits = True
        else:
            letters = True
            beyond_hex |= not (97 <= code <= 102 or 65 <= code <= 70)
    if digits and letters:
        return "mixed" if beyond_hex else "hex"
    return "digits" if digits else "letters"


def reads_as_words(text: bytes, rules: EntropyRules) -> bool:
    """Whether the letters have the pairs of words, in every window of them."""
    low = text.lower()
    frequent = [pair in PAIRS for i in range(len(low) - 1) if (pair := low[i : i + 2]).isalpha()]
    size = min(rules.window - 1, len(frequent))
    return all(sum(frequent[i : i + size]) >= rules.word_pairs * size for i in range(len(frequent) - size + 1))


def random_stretch(candidate: bytes, rules: EntropyRules, skip_words: bool = False) -> tuple[int, int] | None:
    """The stretch from the first to the last window whose entropy reaches its class's threshold; windows of words can be left out."""
    size = rules.window
    if len(candidate) < size:
        return None
    gain = [0.0, *(n * math.log2(n) for n in range(1, size + 2))]
    counts: dict[int, int] = {}
    total, first, last = 0.0, None, 0
    for end, code in enumerate(candidate, 1):
        n = counts.get(code, 0)
        counts[code] = n + 1
        total += gain[n + 1] - gain[n]
        if end > size:
            old = candidate[end - size - 1]
            n = counts[old]
            total += gain[n - 1] - gain[n]
            if n == 1:
                del counts[old]
            else:
                counts[old] = n - 1
        if end >= size and math.log2(size) - total / size >= rules.least_bits[kind := _character_class(counts)] - 1e-9:
            if skip_words and kind == "letters" and reads_as_words(candidate[end - size : end], rules):
                continue
            first, last = (end - size if first is None else first), end
    return None if first is None else (first, last)


def _ordinary(part: bytes, rules: EntropyRules) -> bool:
    """Whether a part of a path or slug is a number, a short run of letters, or letters of one case that read as words."""
    if part.isdigit():
        return len(part) < 12
    one_case = part.isalpha() and (part.islower() or part.isupper() or part[1:].islower())
    return one_case and (len(part) <= 3 or reads_as_words(part, rules))


def suspicious_stretches(candidate: bytes, rules: EntropyRules) -> list[tuple[int, int]]:
    """What remains of a candidate without the ordinary parts of a path, url or slug.

    Such parts are cut off at both ends. If they still make up half of the rest, it is a
    path with a few odd parts, and each of these counts alone.
    """
    parts = [(m.start(), m.end(), _ordinary(m[0], rules)) for m in PART.finditer(candidate)]
    odd = [at for at, (_, _, ordinary) in enumerate(parts) if not ordinary]
    if not odd or len(parts) == 1:
        return [] if not odd and len(parts) > 1 else [(0, len(candidate))]
    rest = parts[odd[0] : odd[-1] + 1]
    if 2 * sum(end - start for start, end, ordinary in rest if ordinary) >= sum(end - start for start, end, _ in rest):
        return [(start, end) for start, end, ordinary in rest if not ordinary]
    # Separators at an end of the candidate belong to a key, as its padding does.
    return [(0 if odd[0] == 0 else rest[0][0], len(candidate) if odd[-1] == len(parts) - 1 else rest[-1][1])]


def find_secrets(text: bytes | None, rules: EntropyRules, allowed: re.Pattern[bytes]) -> list[tuple[int, int, int]]:
    """Spans of one text as (start, kind number, end), in order, counted in characters."""
    if not text:
        return []
    found: list[tuple[int, int, int]] = []
    low = text.lower()
    if any(name in low for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    if b"AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        named = WORDS.fullmatch(m[0])
        if allowed.fullmatch(m[0]) or (named and reads_as_words(named[1], rules)):
            continue
        for first, last in suspicious_stretches(m[0], rules):
            if span := random_stretch(m[0][first:last], rules, skip_words=True):
                # A short number behind random letters belongs to them.
                end = len(m[0]) if named and first + span[1] >= len(named[1]) else first + span[1]
                found.append((m.start() + first + span[0], 3, m.start() + end))
    found.sort()
    if found and not text.isascii():
        characters = _character_offsets(text, sorted({at for start, _, end in found for at in (start, end)}))
        found = [(characters[start], kind, characters[end]) for start, kind, end in found]
    return found


def _character_offsets(text: bytes, offsets: list[int]) -> dict[int, int]:
    out, done, characters = {}, 0, 0
    for at in offsets:
        characters += len(text[done:at].decode("utf-8", "replace"))
        out[at], done = characters, at
    return out


def secret_spans(text_col: str, rules: EntropyRules = EntropyRules()) -> Column:
    """Array of (kind, start, end) for each text, by start and then kind; empty for null or empty texts.

    Offsets count characters from 0 and ``end`` is exclusive. Spans of one kind
    never overlap; those of different kinds may.
    """
    allowed = re.compile("|".join(f"(?:{x})" for x in rules.allow).encode() or rb"(?!)")

    @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(texts: pa.Array) -> pa.Array:
        spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in find_secrets(text, rules, allowed)] for text in each(texts)]
        return pa.array(spans, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return scan(utf8(text_col))


def scan_secrets(texts: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: EntropyRules = EntropyRules()) -> DataFrame:
    """One row per input row: the id and ``secrets``, its array of spans.

    Repeated ids and null ids keep a row each; other columns are ignored.
    """
    return texts.select(F.col(id_col), secret_spans(text_col, rules).alias("secrets"))


def redact_secrets(texts: DataFrame, text_col: str = "text", mask: str = "[secret]", rules: EntropyRules = EntropyRules()) -> DataFrame:
    """The same rows and columns with every span in the text replaced by ``mask``; overlapping spans get one mask."""
    spans = spare_name(texts, "secrets")
    cut = F.aggregate(
        F.col(spans),
        F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at")),
        lambda state, span: F.when(
            span["start"] >= state["at"],
            F.struct(
                F.concat(state["done"], F.substring(F.col(text_col), (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int")), F.lit(mask)).alias("done"),
                span["end"].alias("at"),
            ),
        ).otherwise(F.struct(state["done"].alias("done"), F.greatest(state["at"], span["end"]).alias("at"))),
        lambda state: F.concat(state["done"], F.substring(F.col(text_col), (state["at"] + 1).cast("int"), F.length(F.col(text_col)))),
    )
    found = texts.withColumn(spans, secret_spans(text_col, rules))
    return found.withColumn(text_col, F.when(F.size(spans) > 0, cut).otherwise(F.col(text_col))).select(texts.columns)
