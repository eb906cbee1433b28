"""Column expressions for listing pages: field slices, queue dates, ranks and
digest lines.  All run natively in Spark on the texts the HTML extraction
returns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Site the relative card links belong to.
BASE_URL = "https://hyresratt.example"
# The maximum-age marker on a detail page, followed by two characters of age.
AGE_MARKER = "Högsta tillåtna ålder: "
AGE_WIDTH = 2
# Units that end the rent and size fields, and how many characters before
# each unit belong to the field.
RENT_LABEL, SIZE_LABEL = "Hyra", "Yta"
RENT_UNIT, RENT_WIDTH = "kr/mån", 5
SIZE_UNIT, SIZE_WIDTH = "kvm", 3
# Queue dates: the 32 characters from the first '2' in the statistics box.
QUEUE_SPAN = 32
# A queue date on or after this day marks the applicant's queue position.
QUEUE_CUTOFF = "2012-02-06"
# Rank given when no queue date reaches the cut-off.
QUEUE_NO_HIT = 4
# Youngest maximum age that makes a listing eligible.
MIN_MAX_AGE = 25

# Reasons a detail page yields no usable record, in the order checked.
DETAIL_REASONS = ("no_age", "bad_age", "no_rent", "no_size", "no_queue_box", "no_queue_dates",
                  "bad_queue_date")

_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def absolute_link(href: Column, base: str = BASE_URL) -> Column:
    return F.concat(F.lit(base), href)


def text_after(text: Column, marker: str, width: int) -> Column:
    """The ``width`` characters after the first ``marker``; NULL when absent."""
    pos = F.instr(text, marker)
    return F.when(pos > 0, F.substring(text, pos + F.lit(len(marker)), F.lit(width)))


def text_with_unit(text: Column, unit: str, width: int) -> Column:
    """The first ``unit`` with the ``width`` characters before it; the start
    is clamped to the beginning of the text.  NULL when the unit is absent."""
    pos = F.instr(text, unit)
    start = F.greatest(pos - F.lit(width), F.lit(1))
    return F.when(pos > 0, F.substring(text, start, pos - start + F.lit(len(unit))))


def queue_tokens(box: Column, span: int = QUEUE_SPAN) -> Column:
    """Whitespace-separated tokens of the ``span`` characters from the
    box's first '2'; NULL when there is no '2'."""
    pos = F.instr(box, "2")
    piece = F.substring(box, pos, F.lit(span))
    tokens = F.split(piece, r"(?U)\s+")
    return F.when(pos > 0, F.filter(tokens, lambda t: t != ""))


def parse_queue_date(token: Column) -> Column:
    return F.when(token.rlike(_DATE_SHAPE), F.try_to_date(token, "yyyy-M-d"))


def first_hit_position(dates: Column, cutoff: Column) -> Column:
    """1-based position of the first date that is missing (the token was no
    valid date) or not before ``cutoff``; 0 when there is none."""
    return F.array_position(F.transform(dates, lambda d: F.coalesce(d >= cutoff, F.lit(True))), True)


def number_between(text: Column, label: str, unit: str) -> Column:
    """The whole number between the first ``label`` and the next ``unit``; NULL
    if one is missing or anything but digits and white space around them stands
    there."""
    rest = F.when(F.locate(label, text) > 0, F.substr(text, F.locate(label, text) + len(label)))
    value = F.when(F.locate(unit, rest) > 0, F.left(rest, F.locate(unit, rest) - 1))
    return F.regexp_extract(value, r"(?U)^\s*([0-9]+)\s*$", 1).try_cast("long")


def detail_fields(article: Column, inner: Column, box: Column) -> dict[str, Column]:
    """All listing fields of a detail page and the first failing check.

    Fields after the failing check are NULL, like a record abandoned at
    the first error.
    """
    age_text = text_after(article, AGE_MARKER, AGE_WIDTH)
    max_age = F.regexp_replace(age_text, r"\s", "").try_cast("int")
    rent = text_with_unit(inner, RENT_UNIT, RENT_WIDTH)
    size = text_with_unit(inner, SIZE_UNIT, SIZE_WIDTH)
    tokens = queue_tokens(box)
    hit = first_hit_position(F.transform(tokens, parse_queue_date), F.to_date(F.lit(QUEUE_CUTOFF)))
    hit_token = F.when(hit > 0, F.element_at(tokens, hit.cast("int")))
    bad_date = (hit > 0) & parse_queue_date(hit_token).isNull()
    rank = F.when(hit > 0, hit).otherwise(F.lit(QUEUE_NO_HIT)).cast("int")
    reason = (F.when(age_text.isNull(), F.lit("no_age"))
              .when(max_age.isNull(), F.lit("bad_age"))
              .when(rent.isNull(), F.lit("no_rent"))
              .when(size.isNull(), F.lit("no_size"))
              .when(box.isNull(), F.lit("no_queue_box"))
              .when(tokens.isNull(), F.lit("no_queue_dates"))
              .when(bad_date, F.lit("bad_queue_date")))
    # 1-based position of the failing check (one past the end when none failed);
    # a field survives only when its own check and all earlier ones passed.
    fail_at = F.coalesce(F.array_position(F.array(*[F.lit(r) for r in DETAIL_REASONS]), reason),
                         F.lit(len(DETAIL_REASONS) + 1))

    def kept(col: Column, after: int) -> Column:
        return F.when(fail_at > after, col)

    return {
        "age_text": kept(age_text, 1), "max_age": kept(max_age, 2), "rent": kept(rent, 3),
        "size": kept(size, 4), "queue_tokens": kept(tokens, 6), "queue_rank": kept(rank, 7),
        "reason": reason,
    }


def digest_line(area: Column, age_text: Column, queue_rank: Column, rent: Column, size: Column,
                link: Column) -> Column:
    """Full-digest line: area, 'Age:' age, ', Top ' rank, rent, size, then
    the link and a blank spacer line."""
    return F.concat(area, F.lit("Age:"), age_text, F.lit(", Top "), queue_rank.cast("string"),
                    F.lit(", "), rent, F.lit(", "), size, F.lit("\n"), link, F.lit("\n \n"))


def new_listing_line(area: Column, age_text: Column, queue_rank: Column, rent: Column, size: Column,
                     link: Column) -> Column:
    """Incremental-digest line: area and age in years, queue place, rent,
    size, then the link and a blank spacer line."""
    return F.concat(area, age_text, F.lit(" år, Köplats: "), queue_rank.cast("string"),
                    F.lit(", "), rent, F.lit(", "), size, F.lit("\n"), link, F.lit("\n \n"))


# Subjects and bodies of the outbox messages.
NEWS_SUBJECT = "NEW APARTMENTS!!"
FALLBACK_SUBJECT = "Sad news: Nothing new :("
FALLBACK_BODY = "Hopefully tomorrow brings better prospects"


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
