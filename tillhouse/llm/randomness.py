"""Statistical tests for whether a token looks like encoded random bytes. Uses only DataFrame functions.

The encoding is inferred from the token's characters and used to convert the token to a series of digits. Three kinds
of test are applied (Knuth, "The Art of Computer Programming", vol. 2, 3.3.2): chi-squared uniformity over the
alphabet, runs above and below the alphabet's midpoint, and serial correlation. Each test has its own p-value and the
minimum is used, so a token that fails any test is classified as non-random.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    call_function,
    cbrt,
    coalesce,
    exp,
    greatest,
    least,
    lit,
    position,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.expressions import let_bind, total

# Character classes of each encoding, smallest alphabet first. A token is assigned the first encoding that matches.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}
TOKEN_CHARACTERS = "A-Za-z0-9+/_-"
# The 13 most frequent English letters, in descending order of frequency. They make up most natural text.
COMMON_LETTERS = "etaoinshrdlcu"
# Per-digit uniformity, per-bin uniformity, runs, and serial correlation.
NUM_TESTS = 4


def detect_encoding(token: Column) -> Column:
    """Return the encoding name, or null. Letter-only tokens are base62, as smaller alphabets would likely yield a digit."""

    def matches_alphabet(char_classes: tuple[str, ...]) -> Column:
        alphabet = "".join(char_classes)
        in_alphabet = btrim(token, lit(alphabet)) == ""
        return (
            in_alphabet if len(alphabet) >= 62 else in_alphabet & token.rlike("[0-9]")
        )

    return coalesce(
        *(
            when(matches_alphabet(char_classes), name)
            for name, char_classes in ENCODINGS.items()
        )
    )


def _lookup_by_encoding(encoding: Column, values: dict[str, Column]) -> Column:
    return coalesce(*(when(encoding == name, value) for name, value in values.items()))


def _count_where(values: Column, condition) -> Column:
    return F.size(F.filter(values, condition)).cast("double")


def _chi_squared_to_z_score(chi_squared: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the same tail probabilities (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * degrees_of_freedom)
    return (cbrt(chi_squared / degrees_of_freedom) - 1 + variance) / sqrt(variance)


def uniformity(series: Column, size: Column) -> Column:
    """Return the z-score of a chi-squared test on digit frequencies, for an alphabet of ``size`` characters."""
    length = F.size(series)
    sum_squares = total(
        transform(
            array_distinct(series),
            lambda digit: F.pow(_count_where(series, lambda x: x == digit), 2),
        )
    )
    return _chi_squared_to_z_score(size * sum_squares / length - length, size - 1)


def cells_of(char_classes: tuple[str, ...]) -> list[str]:
    """Build chi-squared bins by splitting each character class into common letters and other characters."""
    common = [
        "".join(char for char in chars if char.lower() in COMMON_LETTERS)
        for chars in char_classes
    ]
    others = [
        "".join(char for char in chars if char.lower() not in COMMON_LETTERS)
        for chars in char_classes
    ]
    return list(filter(None, common + others))


def uniformity_z_score(token: Column, bins: Column, size: Column) -> Column:
    """Return the z-score of a chi-squared test on character ``bins``, which are coarse enough for short tokens."""

    def chi_squared_term(bin_chars: Column) -> Column:
        observed = F.length(token) - F.length(
            call_function("translate", token, bin_chars, lit(""))
        )
        expected = F.length(token) * F.length(bin_chars) / size
        return F.pow(observed - expected, 2) / expected

    return _chi_squared_to_z_score(
        total(transform(bins, chi_squared_term)), F.size(bins) - 1
    )


def _sum_adjacent_pairs(series: Column, combine) -> Column:
    num_pairs = F.size(series) - 1
    return total(
        zip_with(F.slice(series, 1, num_pairs), F.slice(series, 2, num_pairs), combine)
    )


def runs(series: Column, size: Column) -> Column:
    """Return the z-score of the number of runs above and below the alphabet's midpoint."""
    crossings = _sum_adjacent_pairs(
        series,
        lambda left, right: ((2 * left < size) != (2 * right < size)).cast("double"),
    )
    return (2 * crossings - (F.size(series) - 1)) / sqrt(F.size(series) - 1)


def serial_correlation(series: Column, size: Column) -> Column:
    """Return the z-score of the lag-1 autocorrelation of the digits."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    sum_products = _sum_adjacent_pairs(
        series, lambda left, right: (left - mean) * (right - mean)
    )
    return sum_products / variance / sqrt(F.size(series) - 1)


def normal_below(score: Column) -> Column:
    """Approximate the standard normal CDF to within 0.3% of the nearer tail (Börjesson and Sundberg, 1979)."""
    density = exp(-score * score / 2) / math.sqrt(2 * math.pi)
    tail = density / (0.661 * F.abs(score) + 0.339 * sqrt(score * score + 5.51))
    return when(score < 0, tail).otherwise(1 - tail)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the p-value for the null hypothesis that the token's digits are random.

    This is the minimum p-value across the tests, corrected for multiple comparisons (Šidák, 1967). It is roughly
    uniform on [0, 1] for random tokens of any length, and tends to 0 for natural text as the length increases.
    """
    alphabets = {
        name: lit("".join(char_classes)) for name, char_classes in ENCODINGS.items()
    }
    bins_by_encoding = {
        name: lit(cells_of(char_classes)) for name, char_classes in ENCODINGS.items()
    }

    def min_p_value(alphabet: Column, bins: Column) -> Column:
        size = F.length(alphabet).cast("double")

        def max_abs_z_score(series: Column) -> Column:
            return greatest(
                *(
                    F.abs(test(series, size))
                    for test in (uniformity, runs, serial_correlation)
                )
            )

        series = transform(
            split(token, ""), lambda character: position(character, alphabet) - 1
        )
        two_sided_p_value = 2 * let_bind(
            -let_bind(series, max_abs_z_score), normal_below
        )
        return least(
            two_sided_p_value,
            let_bind(-uniformity_z_score(token, bins, size), normal_below),
        )

    def min_p_value_for_alphabet(alphabet: Column) -> Column:
        return let_bind(
            _lookup_by_encoding(encoding, bins_by_encoding),
            lambda bins: min_p_value(alphabet, bins),
        )

    return 1 - F.pow(
        1
        - let_bind(_lookup_by_encoding(encoding, alphabets), min_p_value_for_alphabet),
        NUM_TESTS,
    )
