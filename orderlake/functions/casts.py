"""Casting raw text fields into declared types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text read as a missing value in CSV inputs (the default missing-value
# strings of pandas, so files exchanged with pandas tools load the same way);
# compared after trimming surrounding spaces.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def missing_to_null(text: Column) -> Column:
    """Null for null text or one of the missing-value tokens, else the text."""
    return F.when(F.trim(text).isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(text)


def to_whole_number(text: Column, target: str = "bigint", truncate: bool = False) -> Column:
    """Parse a whole number from text, null if missing or not a whole number.

    ``2`` and ``2.0`` both give 2.  With ``truncate`` a fractional value is cut
    toward zero (``2.7`` gives 2), for id columns that exports write as floats; without
    it a fractional value gives null.  Values out of the target's range give
    null.
    """
    number = F.trim(text).try_cast("decimal(38,6)")  # null for the missing-value tokens too
    whole = number.try_cast(target)  # cuts toward zero
    return whole if truncate else F.when(number == F.floor(number), whole)


def cast_failed(text: Column, parsed: Column) -> Column:
    """True when text that is not missing did not parse."""
    return parsed.isNull() & missing_to_null(text).isNotNull()
