"""Personal data in texts: patterns propose, checksums confirm, context weighs.

Everything is made of Spark's own string and array functions. For each kind of
data a regular expression cuts the text into matches and the gaps between them;
the running length of both gives the positions. Matches that fail their check
(Luhn for cards, mod 97 for account numbers, number ranges for addresses) are
dropped. Words just before a match raise its score, and kinds that are weak by
themselves need such a word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters before a match in which context words count.
CONTEXT_CHARS = 40
#: Matches whose spans are gathered in one array before arrays are joined.
BLOCK = 256
ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is named there."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _positions(text: Column) -> Column:
    return F.sequence(F.lit(1), F.length(text))


def is_address(match: Column) -> Column:
    """Four numbers of at most 255."""
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$")


def passes_luhn(match: Column) -> Column:
    """12 to 19 digits whose Luhn sum is a multiple of ten."""
    digits = _digits(match)

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when((F.length(digits) - place) % 2 == 1, twice).otherwise(digit)

    total = F.aggregate(_positions(digits), F.lit(0), add)
    return F.when(F.length(digits).between(12, 19), total % 10 == 0).otherwise(F.lit(False))


def passes_mod97(match: Column) -> Column:
    """An account number whose letters and digits, first four last, leave 1 modulo 97."""
    plain = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, place: Column) -> Column:
        value = F.instr(F.lit(ALPHABET), F.substr(turned, place, F.lit(1))) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    total = F.aggregate(_positions(turned), F.lit(0), step)
    return F.when(F.length(plain).between(15, 34), total == 1).otherwise(F.lit(False))


def is_dialled(match: Column) -> Column:
    """9 to 15 digits."""
    return F.length(_digits(match)).between(9, 15)


def always(match: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """A kind of data; ``needs`` is text without which the pattern cannot match."""

    name: str
    pattern: str
    needs: str
    check: Callable[[Column], Column] = always
    score: float = 0.7
    context: tuple[str, ...] = field(default=())


#: Runs are possessive and start at their first character, so long runs cost linear time.
BASE_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@", context=("mail", "contact"),
    ),
    Kind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9][.][0-9]", is_address,
        context=("ip", "address", "host"),
    ),
    Kind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9](?:[ -]?[0-9]){11}", passes_luhn,
        context=("card", "visa", "credit"),
    ),
    Kind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", is_dialled,
        context=("phone", "tel", "call"),
    ),
)
ADDED_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        "[A-Z][A-Z][0-9][0-9]", passes_mod97, context=("iban", "account", "bank"),
    ),
    Kind(
        "ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9][0-9]-[0-9]",
        score=0.3, context=("ssn", "social security", "tax id"),
    ),
)
SPAN = "struct<start: int, place: int, kind: string, end: int, score: double>"


def _spans(kind: Kind, place: int, threshold: float) -> Column:
    """Confirmed matches of one kind in column ``text``, as an array of spans.

    Matches are walked in blocks, each with its own array of spans, and the characters
    before a match are carried along, so time grows with the text and not with its square.
    """
    text = F.col("text")
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    pieces = F.arrays_zip(matches.alias("match"), F.split(text, kind.pattern, -1).alias("gap"))
    words = rf"(?i)\b(?:{'|'.join(kind.context)})"
    none = F.array().cast(f"array<{SPAN}>")

    def last(*texts: Column) -> Column:
        """The end of joined texts, as far as context reaches."""
        reach = F.lit(CONTEXT_CHARS)
        return F.right(F.concat(*[F.right(t, reach) for t in texts]), reach)

    def walk(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        match = F.coalesce(piece["match"], F.lit(""))
        nearby = last(state["before"], piece["gap"])
        score = F.lit(kind.score) + F.when(nearby.rlike(words), 0.3).otherwise(0.0)
        found = F.struct(
            start.alias("start"), F.lit(place).alias("place"), F.lit(kind.name).alias("kind"),
            (start + F.length(match)).alias("end"), score.alias("score"),
        )
        counts = piece["match"].isNotNull() & F.coalesce(kind.check(match), F.lit(False)) & (score >= threshold)
        return F.struct(
            (start + F.length(match)).alias("at"), last(nearby, match).alias("before"),
            F.when(counts, F.concat(state["spans"], F.array(found))).otherwise(state["spans"]).alias("spans"),
        )

    def walk_block(state: Column, block: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), state["before"].alias("before"), none.alias("spans"))
        return _with(F.aggregate(block, begin, walk), lambda end: F.struct(
            end["at"].alias("at"), end["before"].alias("before"),
            F.concat(state["blocks"], F.array(end["spans"])).alias("blocks"),
        ))

    nothing = F.struct(
        F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(f"array<array<{SPAN}>>").alias("blocks")
    )
    blocks = _with(pieces, lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda first: F.slice(p, first, F.lit(BLOCK))
    ))
    spans = F.aggregate(blocks, nothing, walk_block, lambda end: F.flatten(end["blocks"]))
    return F.when(text.rlike(kind.needs), spans).otherwise(none)


def personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``documents`` (all columns) plus ``spans``: start, place, kind, end and score.

    Positions count code points from 0, the end is exclusive. Spans are ordered
    by start, then by kind as listed in ``BASE_KINDS`` and ``ADDED_KINDS``.
    Matches of one kind never overlap; those of different kinds may. Null and
    empty texts have no spans (an empty array); repeated rows stay repeated.
    """
    kinds = [*BASE_KINDS, *ADDED_KINDS]
    found = documents.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    spans = F.array_sort(F.concat(*[_spans(k, i, threshold) for i, k in enumerate(kinds)]))
    return found.withColumn("spans", spans)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
