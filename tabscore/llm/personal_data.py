"""Finding and masking personal data with patterns, checksums and context words, as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.llm.tables import without

_FOUND = "array<struct<start:int,end:int,value:string>>"
_SPANS = "array<struct<kind:string,start:int,end:int,score:double,base:boolean>>"

# A match can only start where the last one ended or where its first run of characters starts. Saying so, and never
# giving characters back, keeps the search linear in texts with very long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
LOCAL_PHONE = r"(?<![0-9+().-])\(?0[0-9][0-9()/.\x20-]{5,14}[0-9](?![0-9])"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Order in which kinds are listed, with the score of a confirmed span and words that raise it when they stand just before.
KINDS = {
    "email": (0.8, "mail|contact|write"),
    "ip": (0.6, r"\bip\b|address|host|server|login"),
    "card": (0.8, "card|visa|master|credit|payment"),
    "phone": (0.7, "phone|tel|call|mobile|fax"),
    "iban": (0.8, "iban|account|bank|konto|compte|cuenta"),
}
#: Score of a number without country code. It needs a context word to reach the default threshold.
LOCAL_PHONE_SCORE = 0.3
CONTEXT_CHARACTERS, CONTEXT_SCORE = 40, 0.2


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def occurrences(text: Column, pattern: str) -> Column:
    """Start, end (in code points, end exclusive) and text of all matches, leftmost first, without overlaps.

    The matches and the stretches between them add up to the text, so their lengths give the positions.
    """
    def place(done, pair):
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        here = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(here)).alias("found"))

    none = F.array().cast(_FOUND)
    zero = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda values: F.when(F.size(values) == 0, none).otherwise(
        F.aggregate(F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(values)).alias("gap"), values.alias("value")),
                    zero, place, lambda done: done["found"])))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the Luhn checksum of a string of digits is right."""
    def add(total, i):
        digit = F.substring(digits, -i, 1).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def mod_97(value: Column) -> Column:
    """Whether an international bank account number leaves 1 when divided by 97, its first four characters put last."""
    plain = F.regexp_replace(value, " ", "")
    turned = F.concat(F.substring(plain, 5, 99), F.substring(plain, 1, 4))

    def step(rest, i):
        code = F.ascii(F.substring(turned, i, 1))
        return F.when(code <= 57, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)
    return F.aggregate(F.sequence(F.lit(1), F.char_length(turned)), F.lit(0), step) == 1


def _scored(text: Column, found: Column, kind: str, score: float | None = None) -> Column:
    base, words = KINDS[kind]
    base = base if score is None else score

    def span(s):
        first = F.greatest(s["start"] - CONTEXT_CHARACTERS, F.lit(0))
        near = F.lower(F.substring(text, first + 1, s["start"] - first)).rlike(words)
        return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        F.when(near, base + CONTEXT_SCORE).otherwise(F.lit(base)).alias("score"),
                        F.lit(score is None and kind != "iban").alias("base"))
    return F.transform(found, span)


def personal_spans(text: Column, min_score: float = 0.5) -> Column:
    """All spans of personal data in ``text``, by kind in the order of ``KINDS``, then by start."""
    none = F.array().cast(_FOUND)

    def if_any(sign: str, found: Column) -> Column:
        return F.when(F.contains(text, F.lit(sign)), found).otherwise(none)

    email = if_any("@", occurrences(text, EMAIL))
    ip = F.filter(occurrences(text, IP), lambda s: s["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    card = F.filter(occurrences(text, CARD), lambda s: let(_digits(s["value"]), lambda d: F.when(
        F.char_length(d) <= 19, luhn(d)).otherwise(False)))
    phone = if_any("+", F.filter(occurrences(text, PHONE), lambda s: F.char_length(_digits(s["value"])).between(9, 15)))
    local = F.when(F.lower(text).rlike(KINDS["phone"][1]), F.filter(
        occurrences(text, LOCAL_PHONE), lambda s: F.char_length(_digits(s["value"])).between(9, 15))).otherwise(none)
    iban = F.filter(occurrences(text, IBAN), lambda s: mod_97(s["value"]))

    def phones(known: Column) -> Column:
        free = F.filter(local, lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
        return F.array_sort(F.concat(_scored(text, known, "phone"), _scored(text, free, "phone", LOCAL_PHONE_SCORE)))

    spans = F.concat(_scored(text, email, "email"), _scored(text, ip, "ip"), _scored(text, card, "card"),
                     let(phone, phones), _scored(text, iban, "iban"))
    return F.filter(spans, lambda s: s["score"] >= min_score).cast(_SPANS)


def is_base(span: Column) -> Column:
    """Whether pattern and checksum alone decide on the span, without context or country rules."""
    return span["base"]


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``personal``: kind, start, end (code points, end exclusive) and score of personal data in the whole text.

    Patterns propose spans; byte ranges, digit counts, the Luhn and the mod-97 checksum confirm them; context words
    just before a span raise its score. Spans below ``min_score`` are left out. Null and empty texts have none.
    Everything is an expression of the row, so no row moves and ids may be null or repeated.
    """
    return without(docs, "personal").withColumn("personal", personal_spans(F.coalesce(F.col("text").cast("string"), F.lit("")), min_score))


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; of overlapping spans the first names the gap."""
    def cut(done, s):
        between = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        fresh = s["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(done["text"], between, F.lit("<"), s["kind"], F.lit(">"))).otherwise(done["text"]).alias("text"))

    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    zero = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(by_start, zero, cut, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.lit(2**31 - 1))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
