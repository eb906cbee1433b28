"""Column expressions for customer records: dates, ages and bands.

All are native Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The day on which customer ages are measured.
AGE_AS_OF = "1998-01-01"

# Age band labels: under 25, 25 to 45 inclusive, 46 to 55 ("other"), over 55.
BAND_YOUNG, BAND_ADULT, BAND_OTHER, BAND_SENIOR = "<25", "25-45", "other", ">55"

# Car-count bands: none, one or two (also the fall-through for a missing
# count), and three or more (labelled ">3" although it includes 3).
CARS_NONE, CARS_FEW, CARS_MANY = "0", "1-2", ">3"

# Children-at-home bands; a missing count falls into "0 kids".
KIDS_SOME, KIDS_NONE = ">0 kids", "0 kids"

_MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_mdy_date(text: Column) -> Column:
    """Parse month/day/year text (1-2 digit month and day, 4-digit year).

    The whole value must have that shape, without surrounding spaces;
    anything else (ISO dates, 'NA', impossible days such as 2/30) is NULL.
    """
    return F.when(text.rlike(_MDY_SHAPE), F.try_to_date(text, "M/d/yyyy"))


def age_years(birth: Column, as_of: str = AGE_AS_OF) -> Column:
    """Completed years between ``birth`` and ``as_of``.

    A 29 February birthday counts as 28 February in common years, which is
    what ``add_months`` does.  NULL when the birth date is NULL or later than
    ``as_of``.
    """
    as_of_col = F.to_date(F.lit(as_of))
    years = F.year(as_of_col) - F.year(birth)
    completed = F.when(F.add_months(birth, years * 12) > as_of_col, years - 1).otherwise(years)
    return F.when(birth <= as_of_col, completed.cast("int"))


def age_band(age: Column) -> Column:
    """Age band of an age in completed years; NULL for a NULL age."""
    return (F.when(age < 25, F.lit(BAND_YOUNG))
            .when(age <= 45, F.lit(BAND_ADULT))
            .when(age <= 55, F.lit(BAND_OTHER))
            .when(age > 55, F.lit(BAND_SENIOR)))


def cars_band(cars: Column) -> Column:
    return F.when(cars >= 3, F.lit(CARS_MANY)).when(cars == 0, F.lit(CARS_NONE)).otherwise(F.lit(CARS_FEW))


def kids_band(children: Column) -> Column:
    return F.when(children > 0, F.lit(KIDS_SOME)).otherwise(F.lit(KIDS_NONE))


def positive_log(value: Column) -> Column:
    """Natural log, NULL for NULL or non-positive values."""
    return F.when(value > 0, F.log(value.cast("double")))


def round_half_even(value: Column, digits: int = 0) -> Column:
    return F.bround(value, digits)

