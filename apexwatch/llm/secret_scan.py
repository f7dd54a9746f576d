"""Secret detection and redaction using known patterns and randomness tests.

Each long token is compared with decoys in a set of randomness tests, giving a p-value under the null hypothesis
that it is not a secret. One pass over the corpus builds a histogram of distinct tokens by p-value. The
Benjamini-Hochberg procedure then sets a cutoff per stratum (encoding and length class). Short identifiers are common
and hard to distinguish from keys, so stratifying prevents true positives among long keys from masking false
positives among short tokens. Only token hashes are shuffled, never the text.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch.llm import randomness
from apexwatch.llm.text import text_udf

FALSE_DISCOVERY_RATE = 0.05

# Known secret formats as (pattern, minimum secret length). The pattern's last group captures the secret.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"

_TOKEN = rf"([A-Za-z0-9+/_-]{{{min(randomness.LENGTH_CLASSES)},}})={{0,2}}"
_ANY_PATTERN = "|".join([_TOKEN, *(pattern for pattern, _ in PATTERNS.values())])
_WORDS = re.compile(r"[A-Z]?[a-z+/_-]+|[A-Z+/_-]+")
_LABEL = re.compile(r"(?:[a-z]{2,10}[_-])*")

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_TEST_RESULTS_TYPE = pa.list_(
    pa.struct(
        {
            "encoding": pa.string(),
            "length": pa.int32(),
            "p": pa.float64(),
            "hash": pa.binary(),
        }
    )
)

# P-values are rounded up to this many buckets per power of ten, keeping the histogram small for any corpus size.
_STEPS_PER_DECADE = 100

Stratum = tuple[str, int]


@dataclass(frozen=True)
class SecretScanner:
    """A scanner calibrated to one corpus. ``cutoffs`` holds the highest p-value flagged as a secret per stratum.

    Null and empty texts contain no secrets, and long texts are scanned in full. Cutoffs are inclusive. Rows are
    processed independently, so null and duplicate ids have no effect. Empty input produces empty output.
    """

    tails: dict[str, randomness.NullDistribution]
    cutoffs: dict[Stratum, float]

    def spans(self, text: Column | str) -> Column:
        """Return each secret's ``kind``, ``start`` and exclusive ``end`` in code points, ordered by start, then kind.

        Matches of different patterns may overlap. A random token is included unless a match already covers it.
        """

        def scan_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self._find(text) if text else [] for text in _prefilter_texts(texts)],
                _SPANS_TYPE,
            )

        return text_udf(
            scan_batch, "array<struct<kind: string, start: int, end: int>>"
        )(text)

    def redact(self, docs: DataFrame, marker: str = "[SECRET]") -> DataFrame:
        """Replace secrets in ``text`` with ``marker``, merging overlaps. Null texts and other columns are unchanged."""

        def redact_batch(texts: pa.Array) -> pa.Array:
            redacted = [
                text and _redact_spans(text, self._find(text), marker)
                for text in _prefilter_texts(texts)
            ]
            return pa.array(redacted, pa.string())

        return docs.withColumn(
            "text", F.coalesce(text_udf(redact_batch, "string")("text"), "text")
        )

    def _find(self, text: str) -> list[tuple[str, int, int]]:
        spans, match_mask = [], bytearray(len(text))
        for kind, (pattern, min_length) in PATTERNS.items():
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[1]) >= min_length:
                    spans.append((kind, *match.span(1)))
                    match_mask[slice(*match.span(1))] = b"\1" * len(match[1])
        for start, end, _, stratum, p_value in _score_tokens(text, self.tails):
            if p_value <= self.cutoffs.get(stratum, 0) and not all(
                match_mask[start:end]
            ):
                spans.append((RANDOM_KIND, start, end))
        return sorted(spans, key=lambda span: span[1])


def calibrate_scanner(
    docs: DataFrame, target_fdr: float = FALSE_DISCOVERY_RATE
) -> SecretScanner:
    """Calibrate a scanner on the ``text`` of ``docs`` to a false discovery rate of ``target_fdr`` for random tokens.

    Tokens are deduplicated, so duplicates do not affect the cutoffs. The rate holds provided that the corpus's
    non-secret strings are no more random than the null distribution fitted to the decoys.
    """
    tails = randomness.decoy_tails()
    score_udf = text_udf(
        partial(_score_text_batch, tails),
        "array<struct<encoding: string, length: int, p: double, hash: binary>>",
    )
    histogram = (
        docs.select(F.inline(score_udf("text")))
        .distinct()
        .groupBy("encoding", "length", "p")
        .count()
        .collect()
    )
    cutoffs = {}
    for stratum, rows in groupby(sorted(histogram), key=lambda row: row[:2]):
        p_values, counts = np.array([row[2:] for row in rows]).T
        is_significant = p_values <= target_fdr * np.cumsum(counts) / counts.sum()
        cutoffs[stratum] = float(p_values[is_significant].max(initial=0))
    return SecretScanner(tails, cutoffs)


def _prefilter_texts(texts: pa.Array) -> list[str | None]:
    """Replace texts that match no pattern with None. A single regex pass rules out most of a corpus."""
    has_match = pc.match_substring_regex(texts, _ANY_PATTERN)
    # Arrow's if_else corrupts a sliced string array when the other branch is null, so select by index instead.
    return texts.take(pc.if_else(has_match, np.arange(len(texts)), None)).to_pylist()


def _score_tokens(
    text: str, tails: dict[str, randomness.NullDistribution]
) -> Iterator[tuple[int, int, str, Stratum, float]]:
    """Yield ``(start, end, token, stratum, p_value)`` for each long token that is not plain words.

    The p-value is the probability that a non-secret string looks at least as random. A prefix such as
    ``key_live_`` is included in the span but is not tested.
    """
    for match in re.finditer(_TOKEN, text):
        token = match[1]
        if len(unprefixed := token[_LABEL.match(token).end() :]) >= min(
            randomness.LENGTH_CLASSES
        ):
            token = unprefixed
        if not _WORDS.fullmatch(token) and (
            encoding := randomness.infer_encoding(token)
        ):
            p_value = tails[encoding].p_value(
                randomness.fisher_statistic([token], encoding)[0], len(token)
            )
            rounded_p = 10 ** (
                math.ceil(_STEPS_PER_DECADE * math.log10(p_value)) / _STEPS_PER_DECADE
            )
            yield *match.span(), token, (
                encoding,
                randomness.length_class(token),
            ), rounded_p


def _score_text_batch(
    tails: dict[str, randomness.NullDistribution], texts: pa.Array
) -> pa.Array:
    scored = (_score_tokens(text or "", tails) for text in _prefilter_texts(texts))
    rows = [
        [
            (*stratum, p, xxhash.xxh3_64_digest(token.encode()))
            for *_, token, stratum, p in row
        ]
        for row in scored
    ]
    return pa.array(rows, _TEST_RESULTS_TYPE)


def _redact_spans(text: str, spans: list[tuple[str, int, int]], marker: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
