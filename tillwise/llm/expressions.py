"""Column expressions whose per-row cost is near-linear in the size of the row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly or inside lambdas."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute inclusive prefix sums or maxima of non-negative integers, doubling the offset in each of log n passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        offset = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda x, idx: combine(x, F.coalesce(F.get(acc, idx - offset), F.lit(0))),
        )

    def scan(items: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each ``(start, end)`` span of zero-based, end-exclusive code point offsets.

    ``substring`` rescans UTF-8 from the start for every span, whereas fixed-width UTF-32 can be sliced directly.
    """

    def extract_span(utf32: Column, span: Column) -> Column:
        span_bytes = F.substring(
            utf32, span["start"] * 4 + 1, (span["end"] - span["start"]) * 4
        )
        return F.decode(F.concat(F.lit(_UTF32_BOM), span_bytes), "UTF-32")

    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(spans, lambda span: extract_span(utf32, span)),
    )


def make_span(start: Column, end: Column) -> Column:
    """Build a ``(start, end)`` struct."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
