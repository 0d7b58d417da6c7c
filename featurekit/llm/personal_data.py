"""Personal data in texts: patterns propose spans, checksums confirm them and
nearby words adjust their score.  DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurekit.llm.storage import corpus_table

#: Spans with this score or more are reported.
MIN_SCORE = 0.5
#: A context word within so many characters before or after a span adds to it.
CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3

#: Matches whose positions are summed up at once (see ``sums_before``).
_CHUNK = 512


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _digit_count(value: Column, low: int, high: int) -> Column:
    return F.length(_digits(value)).between(low, high)


def passes_luhn(value: Column) -> Column:
    """Luhn's check of the digits in ``value``."""

    def check(digits: Column) -> Column:
        def weigh(d: Column, i: Column) -> Column:
            doubled = 2 * d.cast("int") - F.when(d > "4", 9).otherwise(0)
            return F.when(i % 2 == 1, doubled).otherwise(d.cast("int"))

        weighed = F.transform(F.split(F.reverse(digits), ""), weigh)
        return F.aggregate(weighed, F.lit(0), lambda a, x: a + x) % 10 == 0

    return _let(_digits(value), check)


def passes_mod97(value: Column) -> Column:
    """The check of account numbers: with the first four characters moved to
    the end and A-Z read as 10 to 35, the number leaves 1 divided by 97."""

    def step(rest: Column, c: Column) -> Column:
        return F.when(c <= "9", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97

    compact = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))
    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _is_address(value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: F.ltrim(x, F.lit("0")))
    return F.forall(parts, lambda x: (F.length(x) < 3) | ((F.length(x) == 3) & (x <= "255")))


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``needs`` is a text without which ``pattern`` can't match, to skip texts
    quickly.  A match counts ``score`` if ``confirm`` holds, else nothing, and
    CONTEXT_SCORE more near a word of ``context``."""

    name: str
    pattern: str
    score: float
    context: str
    confirm: Callable[[Column], Column] = lambda value: F.lit(True)
    needs: str = "[0-9]"


# Quantifiers are possessive and matches start where a run of characters starts,
# so that very long runs are read once.
STANDARD_KINDS = [
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.7, r"mail|contact|kontakt|correo|courriel", needs="@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.6, r"\bip\b|address|host|server", _is_address),
    Kind(
        "card", r"[0-9](?:[\x20-]?[0-9]){13,}+", 0.7, r"card|karte|carte|tarjeta|visa",
        lambda x: F.when(_digit_count(x, 14, 19), passes_luhn(x)).otherwise(False),
    ),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.6, r"\btel|phone|call|mobil|fax|anruf|appel|llam",
        lambda x: _digit_count(x, 10, 15), r"\+",
    ),
]
FURTHER_KINDS = [
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?(?![A-Za-z0-9])",
        0.7, r"iban|account|konto|compte|cuenta", passes_mod97,
    ),
    Kind(
        "social_security",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        0.3, r"\bssn\b|social security",
    ),
    Kind(
        "local_phone",
        r"(?<![0-9+().-]|[0-9]\x20)\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{4}(?![0-9]|[\x20.-][0-9])",
        0.3, r"\btel|phone|call|mobil|fax|anruf|appel|llam",
    ),
    Kind(
        "birth_date",
        r"(?<![0-9])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})(?![0-9])",
        0.3, r"\bborn\b|birth|\bdob\b|geboren|geburt|\bnée?\b|naissance|nacid[oa]|nacimiento",
    ),
]


def sums_before(numbers: Column) -> Column:
    """For each element of an array, the sum of those before it.  Works in
    chunks: a long array isn't copied for every element."""

    def running(part: Column) -> Column:
        return F.aggregate(
            part, F.array(F.lit(0)), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
        )

    def join(chunks: Column) -> Column:
        return _let(
            running(F.transform(chunks, lambda sums: F.element_at(sums, -1))),
            lambda before: F.flatten(
                F.transform(
                    chunks,
                    lambda sums, i: F.transform(F.slice(sums, 1, F.size(sums) - 1), lambda x: x + before[i]),
                )
            ),
        )

    starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(_CHUNK))
    return _let(F.transform(starts, lambda i: running(F.slice(numbers, i, F.lit(_CHUNK)))), join)


def spans_of_kind(text: str, kind: Kind, order: int) -> Column:
    """Confirmed matches of ``kind`` in the column ``text``, with positions in
    code points: an array of (start, order, end, kind, score)."""
    matches = F.when(
        F.col(text).rlike(kind.needs), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    ).otherwise(F.array().cast("array<string>"))

    def place(found: Column, between: Column) -> Column:
        steps = F.transform(found, lambda x, i: F.length(x) + F.length(between[i]))

        def span(value: Column, i: Column, before: Column) -> Column:
            start = before[i] + F.length(between[i])
            near = F.concat_ws(
                " ", F.right(between[i], F.lit(CONTEXT_CHARS)), F.left(between[i + 1], F.lit(CONTEXT_CHARS))
            )
            context = F.when(near.rlike(f"(?iu){kind.context}"), CONTEXT_SCORE).otherwise(0.0)
            return F.struct(
                start.alias("start"), F.lit(order).alias("order"), (start + F.length(value)).alias("end"),
                F.lit(kind.name).alias("kind"),
                F.when(kind.confirm(value), kind.score + context).otherwise(0.0).alias("score"),
            )

        return _let(sums_before(steps), lambda before: F.transform(found, lambda x, i: span(x, i, before)))

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    placed = _let(
        matches,
        lambda found: F.when(
            F.size(found) > 0, _let(F.split(text, kind.pattern, -1), lambda between: place(found, between))
        ).otherwise(none),
    )
    return F.filter(placed, lambda s: s["score"] >= MIN_SCORE)


def find_personal_data(docs: DataFrame, kinds: list[Kind] | None = None) -> DataFrame:
    """Spans of personal data in every row of ``docs``: (doc_id, spans).

    ``spans`` is sorted by start, then by the order of ``kinds``, and holds
    start and end (code points, end exclusive), kind and score.  Matches of one
    kind never overlap, those of different kinds may.  Null and empty texts
    have no spans; repeated rows give one row each; columns other than doc_id
    and text are ignored; an empty table gives no rows.
    """
    spans = [
        spans_of_kind("text", kind, i) for i, kind in enumerate(kinds or STANDARD_KINDS + FURTHER_KINDS)
    ]
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.select("doc_id", F.sort_array(F.concat(*spans)).alias("spans"))


def list_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts per standard kind, a digest of
    the standard spans, and all spans."""
    found = find_personal_data(corpus_table(spark, tables_dir, "documents"))
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long")
    standard = F.filter("spans", lambda s: s["order"] < len(STANDARD_KINDS))
    return found.select(
        "doc_id",
        *[count(kind.name).alias(f"n_{kind.name}") for kind in STANDARD_KINDS],
        F.sha2(list_spans(standard), 256).alias("base_sha256"),
        list_spans(F.col("spans")).alias("spans"),
    )
