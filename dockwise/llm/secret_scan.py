"""Secret detection and redaction using regex patterns and a randomness model."""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, coalesce, concat_ws, transform

from dockwise.llm.frames import temp_column_name, sanitise_text
from dockwise.llm.markov import RandomnessModel
from dockwise.llm.workers import Columns, with_batch_results

# Span kinds, in tie-break order for spans with the same start offset.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

# Patterns for credential assignments, cloud access keys, hexadecimal keys and candidates for the
# model to score. Each behaves identically in the Python and Arrow regex engines.
_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "random": r"([A-Za-z0-9+/_-]{16,})={0,2}",
}
_MIN_ASSIGNED_VALUE_LENGTH = 12

# Minimum log-odds of being random for a candidate string to be reported.
MIN_LOG_RATIO = 10.0

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
)
_Span = tuple[str, int, int]


def scan_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    min_log_ratio: float = MIN_LOG_RATIO,
) -> DataFrame:
    """Add `spans`: the `kind`, `start` and `end` of each secret in the full text, sorted by start.

    Offsets are zero-based code point positions, and `end` is exclusive. Pattern matches are always
    reported, and matches of different kinds may overlap. An `assign` span includes the variable
    name. A `random` span is a sequence of 16 or more key characters that the model classifies as
    random and that is not contained in a pattern match.

    Null or empty text has no spans. All rows are preserved, including duplicates, and empty input
    returns no rows. An existing `spans` column is overwritten.
    """
    schema = {"spans": "array<struct<kind: string, start: int, end: int>>"}
    return with_batch_results(
        documents, sanitise_text(text), partial(_scan, model, min_log_ratio), schema
    )


def redact_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    text: str = "text",
    min_log_ratio: float = MIN_LOG_RATIO,
    mark: str = "[SECRET]",
) -> DataFrame:
    """Replace each span found by `scan_secrets` with `mark`, merging overlapping spans.

    Texts without secrets, null texts and all other columns are unchanged.
    """
    redacted_col = temp_column_name()
    redact_fn = partial(_redact, model, min_log_ratio, mark)
    scanned = with_batch_results(
        documents, sanitise_text(text), redact_fn, {redacted_col: "string"}
    )
    return scanned.withColumn(text, coalesce(redacted_col, text)).drop(redacted_col)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _iter_matches(texts: pa.Array, kind: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering in Arrow so Python scans only matching texts."""
    pattern = re.compile(_PATTERNS[kind], re.ASCII)
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, pattern.pattern)
    ).tolist():
        for match in pattern.finditer(texts[row].as_py()):
            # Check the length after matching, since a short value must still consume its input.
            if kind != "assign" or len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
                yield row, match


def _find_spans(
    model: RandomnessModel, min_log_ratio: float, texts: pa.Array
) -> list[list[_Span]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for kind in PATTERN_KINDS:
        for row, match in _iter_matches(texts, kind):
            spans_by_row[row].append((kind, *match.span()))
    candidates = list(_iter_matches(texts, "random"))
    log_ratios = model.log_ratios(
        pa.array([match[1] for _, match in candidates], pa.string())
    )
    for i in np.flatnonzero(log_ratios >= min_log_ratio):
        row, match = candidates[i]
        spans_by_row[row].append(("random", *match.span()))
    return [
        list(_sort_and_prune_spans(spans)) if spans else spans for spans in spans_by_row
    ]


def _sort_and_prune_spans(spans: list[_Span]) -> Iterator[_Span]:
    """Sort spans by start and kind, dropping `random` spans contained in another span."""
    max_end = 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind in PATTERN_KINDS or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)


def _scan(model: RandomnessModel, min_log_ratio: float, texts: pa.Array) -> Columns:
    return [
        pa.array(_find_spans(model, min_log_ratio, texts), pa.list_(_SPAN_ARROW_TYPE))
    ]


def _redact(
    model: RandomnessModel, min_log_ratio: float, mark: str, texts: pa.Array
) -> Columns:
    """Return redacted texts, with null for unchanged ones to avoid sending them back to the JVM."""
    redacted_texts = [
        (
            mark.join(_iter_text_outside_spans(texts[row].as_py(), spans))
            if spans
            else None
        )
        for row, spans in enumerate(_find_spans(model, min_log_ratio, texts))
    ]
    return [pa.array(redacted_texts, pa.string())]


def _iter_text_outside_spans(text: str, spans: list[_Span]) -> Iterator[str]:
    max_end = 0
    for _, start, end in spans:
        if start >= max_end:
            yield text[max_end:start]
        max_end = max(max_end, end)
    yield text[max_end:]
