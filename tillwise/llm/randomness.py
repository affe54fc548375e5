"""Statistical randomness tests that distinguish generated keys from names, paths and other human-written tokens.

Each test returns a z-score that is approximately standard normal if the token's characters were drawn uniformly and
independently from its alphabet. The scores combine into a distance from randomness. All tests are column expressions.
"""

import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.llm.expressions import let

_BASE62 = digits + ascii_uppercase + ascii_lowercase
# A token is tested against the first alphabet that contains all of its characters.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": "+/" + _BASE62,
    "base64url": "-_" + _BASE62,
    "mixed base64": "+/-_" + _BASE62,
}
_SYMBOL_CLASSES = ["[0-9]", "[A-Z]", "[a-z]", "[-+/_]"]

# Human-written tokens typically have a distance from randomness of at least this value times sqrt(length).
_NONRANDOM_DISTANCE = 0.85
# Only a few in 10,000 random tokens exceed this distance, regardless of length.
_RANDOM_DISTANCE = 5.0
# Correlation between the runs test and serial test scores for uniformly distributed characters.
_RUNS_SERIAL_CORRELATION = -0.75


def randomness_scores(token: Column) -> Column:
    """Return an ``(encoding, uniformity, class_balance, runs, serial)`` struct for a token of two or more characters.

    The first two scores are chi-squared tests over individual characters and character classes (digits, uppercase,
    lowercase, punctuation). ``runs`` tests crossings of the alphabet's median, and ``serial`` tests lag-1 autocorrelation.
    """

    def compute_scores(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        alphabet_size = F.length(alphabet)
        length = F.length(token)
        ranks = F.transform(
            F.split(token, ""),
            lambda symbol: F.position(symbol, alphabet) - (alphabet_size + 1) / 2,
        )
        lag_products = let(
            ranks,
            lambda r: F.transform(
                F.slice(r, 2, length - 1), lambda rank, i: rank * r[i]
            ),
        )
        return let(
            lag_products,
            lambda products: F.struct(
                encoding["name"].alias("encoding"),
                _symbol_uniformity(token, alphabet).alias("uniformity"),
                _class_balance(token, alphabet).alias("class_balance"),
                (
                    -_array_sum(
                        F.transform(products, lambda product: F.signum(product))
                    )
                    / F.sqrt(length - 1)
                ).alias("runs"),
                (
                    _array_sum(products)
                    * 12
                    / (alphabet_size * alphabet_size - 1)
                    / F.sqrt(length - 1)
                ).alias("serial"),
            ),
        )

    encoding_matches = [
        F.when(
            token.rlike(f"^[{re.escape(alphabet)}]++$"),
            F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")),
        )
        for name, alphabet in ENCODINGS.items()
    ]
    return let(F.coalesce(*encoding_matches), compute_scores)


def nonrandom_p_value(token: Column) -> Column:
    """Return the probability that a human-written token of this length looks this random, or 1 if it fails the tests.

    The tests have little power on short tokens, so the null hypothesis is that the token is human-written. Under
    that hypothesis, its distance from randomness grows with the square root of its length.
    """

    def compute_distance(scores: Column) -> Column:
        serial_residual = (
            scores["serial"] - _RUNS_SERIAL_CORRELATION * scores["runs"]
        ) / (1 - _RUNS_SERIAL_CORRELATION**2) ** 0.5
        one_sided_scores = [
            F.greatest(scores[test], F.lit(0.0))
            for test in ("uniformity", "class_balance")
        ]
        return reduce(F.hypot, [*one_sided_scores, scores["runs"], serial_residual])

    def compute_p_value(distance: Column) -> Column:
        expected = _NONRANDOM_DISTANCE * F.sqrt(F.length(token))
        return F.when(
            distance <= _RANDOM_DISTANCE, _normal_cdf(distance - expected)
        ).otherwise(1.0)

    return let(let(randomness_scores(token), compute_distance), compute_p_value)


def benjamini_hochberg(candidates: Column, fdr: float) -> Column:
    """Keep the structs whose ``p_value`` is significant under Benjamini-Hochberg at false discovery rate ``fdr``."""

    def filter_significant(items: Column) -> Column:
        sorted_p_values = F.sort_array(items["p_value"])
        cutoff = F.array_max(
            F.filter(
                sorted_p_values,
                lambda p_value, i: p_value * F.size(items) <= fdr * (i + 1),
            )
        )
        return let(
            cutoff,
            lambda threshold: F.filter(
                items, lambda item: item["p_value"] <= threshold
            ),
        )

    return let(candidates, filter_significant)


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    alphabet_size = F.length(alphabet)
    length = F.length(token)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: F.pow(length - F.length(F.replace(token, symbol)), 2),
    )
    return _chi_squared_score(
        _array_sum(squared_counts) * alphabet_size / length - length, alphabet_size - 1
    )


def _class_balance(token: Column, alphabet: Column) -> Column:
    def chi_squared_term(pattern: str) -> Column:
        expected = (
            F.regexp_count(alphabet, F.lit(pattern))
            / F.length(alphabet)
            * F.length(token)
        )
        return F.try_divide(F.pow(F.regexp_count(token, F.lit(pattern)), 2), expected)

    class_terms = F.array_compact(F.array(*map(chi_squared_term, _SYMBOL_CLASSES)))
    return let(
        class_terms,
        lambda terms: _chi_squared_score(
            _array_sum(terms) - F.length(token), F.size(terms) - 1
        ),
    )


def _chi_squared_score(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Convert a chi-squared statistic to a z-score with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)


def _normal_cdf(z_score: Column) -> Column:
    """Approximate the standard normal CDF with a logistic function, with error below 0.0002 (Bowling et al., 2009)."""
    return 1 / (1 + F.exp(-1.5976 * z_score - 0.07056 * F.pow(z_score, 3)))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
