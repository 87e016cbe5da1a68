"""Personal data in texts, found and masked with DataFrame functions.

Regular expressions propose spans of each kind, checksums (Luhn for cards,
mod 97 for bank accounts) and value ranges confirm them, and words near
a span raise its score.  Spans that reach MIN_SCORE count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statsync.llm import common

MIN_SCORE = 0.5
CONTEXT_CHARS = 40


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, its score without evidence and with each sort of evidence."""

    name: str
    pattern: str
    score: float
    confirmed: float = 0.0
    context: str = ""
    near_context: float = 0.0
    #: Words directly before a span that name another sort of number; context beyond the match before it, or behind it, then does not count.
    other: str = ""


#: Characters of an account number, by the countries that use that length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """Account numbers of their country's length, so that words behind them stay out; others without spaces."""
    known = "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])" for n, c in IBAN_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|[A-Z]{{2}}[0-9]{{2}}[A-Z0-9]{{11,30}}+(?![A-Za-z0-9]))"


# Possessive quantifiers and the look-behinds change no match: they keep a
# long run of one character class from being tried at each of its positions.
BASE_KINDS = [
    Kind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
    ),
    Kind("ip", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", 0.0, confirmed=0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", 0.0, confirmed=0.8),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.0, confirmed=0.7),
]
MORE_KINDS = [
    Kind("iban", _iban_pattern(), 0.0, confirmed=0.9),
    Kind(
        "social_security",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.3,
        context=r"ssn|social security",
        near_context=0.4,
        other=r"\b(?:order|invoice|item|part|serial|ticket)[^a-z0-9]*$",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+(-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9-])",
        0.3,
        context=r"\b(?:phone|tel|telephone|call|mobile|fax)\b",
        near_context=0.4,
    ),
]
KINDS = BASE_KINDS + MORE_KINDS

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_SPAN = "array<struct<start:int,end:int,value:string,before:string,around:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """Remainder of an account number by 97, letters counting from 10, its first four characters last."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))
    codes = F.transform(F.sequence(F.lit(1), F.length(moved)), lambda k: F.ascii(F.substr(moved, k, F.lit(1))))
    step = lambda left, code: F.when(code < 58, left * 10 + code - 48).otherwise(left * 100 + code - 55) % 97
    return F.aggregate(codes, F.lit(0), step)


def _confirmed(kind: str, value: Column) -> Column:
    """Whether the checksum or range of a kind holds for a value."""
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    if kind == "iban":
        return _mod97(value) == 1
    return F.lit(False)


def _place(text: Column, found: Column, kind: Kind) -> Column:
    """Start, end, value and context of each match, from the texts between matches.

    before is the text since the match before, around all text near the match on
    both sides; both have at most CONTEXT_CHARS on a side and are in lower case.
    """
    gaps = F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(found))
    pairs = F.zip_with(gaps, found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    behind = F.transform(found, lambda _: F.lit(""))
    if kind.context:
        behind = F.regexp_extract_all(text, F.lit(rf"{kind.pattern}(?=((?s:.{{0,{CONTEXT_CHARS}}})))"), F.lit(1))
    matches = F.zip_with(
        pairs, behind, lambda p, after: F.struct(p["gap"].alias("gap"), p["value"].alias("value"), after.alias("after"))
    )
    last = lambda part: F.right(part, F.lit(CONTEXT_CHARS))

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + F.length(match["gap"])
        end = start + F.length(match["value"])
        ahead = last(F.concat(state["tail"], match["gap"])) if kind.context else F.lit("")
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            match["value"].alias("value"),
            F.lower(last(match["gap"])).alias("before"),
            F.lower(F.concat(ahead, F.lit("\n"), match["after"])).alias("around"),
        )
        tail = last(F.concat(ahead, match["value"]))
        return F.struct(end.alias("at"), tail.alias("tail"), F.concat(state["spans"], F.array(span)).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.array().cast(_SPAN).alias("spans"))
    return F.aggregate(matches, nothing, step, lambda state: state["spans"])


def _has_context(kind: Kind, span: Column) -> Column:
    around = span["around"].rlike(kind.context)
    if kind.other:
        around = around & ~span["before"].rlike(kind.other)
    return span["before"].rlike(kind.context) | around


def _scored(kind: Kind, span: Column) -> Column:
    score = F.lit(kind.score)
    if kind.confirmed:
        score = score + F.when(_confirmed(kind.name, span["value"]), kind.confirmed).otherwise(0.0)
    if kind.context:
        score = score + F.when(_has_context(kind, span), kind.near_context).otherwise(0.0)
    return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"), score.alias("score"))


def _accepted(kind: Kind, spans: Column, min_score: float) -> Column:
    return F.filter(F.transform(spans, lambda s: _scored(kind, s)), lambda s: s["score"] >= min_score)


def find_personal_data(docs: DataFrame, kinds: list[Kind] = KINDS, min_score: float = MIN_SCORE) -> DataFrame:
    """docs with the column spans: kind, start, end (exclusive, in characters) and score of each span.

    Spans are sorted by kind, in the order of kinds, then by start; spans of
    different kinds may overlap.  Null and empty texts have none.  A column
    named spans is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.drop("spans")
    named = list(zip(common.unused_names(docs, *[f"_{k.name}" for k in kinds]), kinds, strict=True))
    found = {c: F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)) for c, k in named}
    # Most texts hold no match of a kind; they are not split.
    placed = {c: F.when(F.size(c) > 0, _place(text, F.col(c), k)) for c, k in named}
    scored = {c: _accepted(k, F.col(c), min_score) for c, k in named}
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    spans = F.concat(*[F.coalesce(c, none) for c, _ in named])
    out = docs.withColumns(found).withColumns(placed).withColumns(scored).withColumn("spans", spans)
    return out.drop(*found)


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_personal_data(docs: DataFrame, kinds: list[Kind] = KINDS, min_score: float = MIN_SCORE) -> DataFrame:
    """docs with every found span replaced by its kind in angle brackets.

    Overlapping spans become one tag.  Rows and columns stay as they are, a
    null text stays null, and n_chars, if present, follows a changed text.
    """
    (own,) = common.unused_names(docs, "_spans")
    marked = find_personal_data(docs.withColumnRenamed("spans", own), kinds, min_score)
    ordered = F.array_sort(
        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    )

    def step(state: Column, span: Column) -> Column:
        kept = F.substr(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], kept, tag)).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(ordered, start, step, lambda s: F.concat(s["out"], F.substr(F.col("text"), s["at"] + 1)))
    hit = F.size("spans") > 0
    changes = {"text": F.when(hit, masked).otherwise(F.col("text"))}
    out = marked.withColumns(changes)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(hit, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
    return out.drop("spans").withColumnRenamed(own, "spans").select(docs.columns)
