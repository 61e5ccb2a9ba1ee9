"""Establishment identifier check digits (modulus 11)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the modulus-11 rule for the first and the second check digit.
FIRST_DIGIT_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _check_digit(digits: Column, weights: tuple[int, ...]) -> Column:
    """Modulus-11 digit of an array of ints: 0 when the remainder is below 2,
    else 11 minus the remainder."""
    w = F.array(*[F.lit(x) for x in weights])
    total = F.aggregate(F.zip_with(digits, w, lambda d, k: d * k), F.lit(0), lambda acc, x: acc + x)
    r = total % F.lit(11)
    return F.when(r < 2, F.lit(0)).otherwise(F.lit(11) - r)


def expected_check_digits(basico: Column, ordem: Column) -> Column:
    """The two check digits as text, for well-formed 8 + 4 ASCII-digit parts."""
    twelve = F.transform(F.split(F.concat(basico, ordem), ""), lambda x: x.cast("int"))
    first = _check_digit(twelve, FIRST_DIGIT_WEIGHTS)
    second = _check_digit(F.concat(twelve, F.array(first)), SECOND_DIGIT_WEIGHTS)
    return F.concat(first.cast("string"), second.cast("string"))


def well_formed_key(basico: Column, ordem: Column, dv: Column) -> Column:
    """All three parts present and exactly 8, 4 and 2 ASCII digits."""
    return F.coalesce(
        basico.rlike(r"^[0-9]{8}\z") & ordem.rlike(r"^[0-9]{4}\z") & dv.rlike(r"^[0-9]{2}\z"),
        F.lit(False),
    )
