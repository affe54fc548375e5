"""Tests for secret scanning. All keys and passwords are fake."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tillwise.llm.randomness import randomness_scores, benjamini_hochberg

REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def test_randomness_scores_match_reference_formulas(spark):
    token = "00ff3a9c1b77e0d4aa58c2"
    scores = spark.range(1).select(randomness_scores(F.lit(token))).first()[0]
    digits = np.array([int(symbol, 16) for symbol in token])
    chi_squared = ((np.bincount(digits, minlength=16) - 22 / 16) ** 2 / (22 / 16)).sum()
    standardized = (digits - 7.5) / np.arange(16).std()
    assert scores.encoding == "hex"
    assert scores.uniformity == pytest.approx(
        ((chi_squared / 15) ** (1 / 3) - 1 + 2 / 135) / (2 / 135) ** 0.5
    )
    assert scores.runs == pytest.approx(
        (2 * np.count_nonzero(np.diff(digits > 7)) - 21) / 21**0.5
    )
    assert scores.serial == pytest.approx(
        standardized[1:] @ standardized[:-1] / 21**0.5
    )


def test_benjamini_hochberg_applies_step_up_rule(spark):
    candidates = F.transform(
        F.lit([0.5, 0.029, 0.001, 0.045, 0.025]), lambda p: F.struct(p.alias("p_value"))
    )
    assert spark.range(1).select(
        benjamini_hochberg(candidates, 0.05)["p_value"]
    ).first()[0] == [0.029, 0.001, 0.025]
