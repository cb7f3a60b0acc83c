"""Personal data in texts: patterns propose spans, checksums confirm them, and context adjusts their score.

All work is done by SQL functions, in one pass over the texts and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feira.llm.spans import matches

#: Characters on each side of a span that are searched for context words.
CONTEXT = 40
#: Score from which a proposed span counts.
ENOUGH = 0.5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _card(text: Column) -> Column:
    digits = _digits(text)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _iban(text: Column) -> Column:
    """ISO 13616: with the first four characters at the end and letters as 10 to 35, the number mod 97 is 1."""
    code = F.regexp_replace(text, " ", "")
    turned = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))

    def step(rest: Column, c: Column) -> Column:
        value = F.ascii(c)
        return F.when(value >= 65, (rest * 100 + value - 55) % 97).otherwise((rest * 10 + value - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``score`` is that of a confirmed span; a context word nearby adds 0.3. ``certain``
    kinds count whatever their score.
    """

    name: str
    pattern: str
    confirm: object
    score: float
    context: str
    certain: bool = True


#: ISO 13616: countries by the number of characters in their account numbers.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _iban_pattern() -> str:
    """An account number of its country's length, in groups or not; what follows after a blank isn't part of it."""
    kinds = (f"(?:{'|'.join(c.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}+" for n, c in IBAN_LENGTHS.items())
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(kinds)})(?![A-Za-z0-9])"


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

#: Patterns use possessive repeats and start at the first character of a run, so that long runs take linear time.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda t: F.lit(True),
        0.9,
        "mail|contact|write|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda t: t.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        0.6,
        r"\bip\b|address|server|host|login",
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _card, 0.8, "card|visa|master|amex|credit|tarjeta|carte|karte"),
    Kind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda t: F.length(_digits(t)).between(9, 15),
        0.7,
        r"phone|\btel|call|mobile|fax|telefon|appel",
    ),
    Kind("iban", _iban_pattern(), _iban, 0.9, "iban|account|bank|konto|cuenta", False),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda t: ~t.rlike("^(000|666|9..)|-00-|-0000$"),
        0.3,
        r"\bssn\b|social security|national id",
        False,
    ),
)


def personal_data(text: Column) -> Column:
    """Spans of personal data: kind, start, end (characters, end exclusive) and score.

    They are ordered by kind, as :data:`KINDS` lists them, then by place; spans of
    different kinds may overlap. Null and empty texts have none.
    """

    def spans(kind: Kind) -> Column:
        def scored(s: Column) -> Column:
            from_ = F.greatest(F.lit(0), s["start"] - CONTEXT)
            before = F.substr(text, (from_ + 1).cast("int"), (s["start"] - from_).cast("int"))
            after = F.substr(text, (s["end"] + 1).cast("int"), F.lit(CONTEXT))
            near = before.rlike(f"(?i){kind.context}") | after.rlike(f"(?i){kind.context}")
            score = F.lit(kind.score) + F.when(near, 0.3).otherwise(0.0)
            return F.struct(F.lit(kind.name).alias("kind"), s["start"], s["end"], F.least(score, F.lit(1.0)).alias("score"))

        confirmed = F.filter(matches(F.coalesce(text, F.lit("")), kind.pattern), lambda s: kind.confirm(s["text"]))
        found = F.transform(confirmed, scored)
        return found if kind.certain else F.filter(found, lambda s: s["score"] >= ENOUGH)

    return F.concat(*map(spans, KINDS))


def masked(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans the first names them all."""
    placed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    empty = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("out"))

    def add(state: Column, s: Column) -> Column:
        gap = F.substr(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        more = F.array(gap, F.concat(F.lit("<"), s["kind"], F.lit(">")))
        fresh = s["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], s["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], more)).otherwise(state["out"]).alias("out"),
        )

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["out"], ""), F.substr(text, (state["at"] + 1).cast("int")))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(placed, empty, add, finish))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data masked in ``text_col``; other columns and all rows stay."""
    return docs.withColumn(text_col, masked(F.col(text_col), personal_data(F.col(text_col))))
