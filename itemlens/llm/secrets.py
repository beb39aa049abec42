"""Detect and mask credentials using only Spark SQL functions, without a shuffle.

Regex patterns detect well-known secret formats. In addition, every long run of one character class is
a candidate: unless it matches the allow-list, it is scanned with a sliding window and flagged as a
secret if the Shannon entropy of any window reaches the threshold for its class.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from itemlens.functions.sql import let, literal, literals, once, quoted
from itemlens.llm.rows import column, packed, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A regex whose ``group``, which must end the match, is a secret if it has at least ``min_length`` characters.

    ``clues`` is an optional substring prefilter: texts without one are skipped, so every match must contain one.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0
    clues: Sequence[str] = ()


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet and the entropy threshold, in bits per character, at which a window over it is considered random."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
        clues=(":", "="),
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}", clues=("AKIA",)),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# A random window has an entropy of about 3.6 bits for hex and 4.05 for base64, +/- 0.15.
CHARACTER_CLASSES = (
    CharacterClass("random_hex", string.hexdigits, window=32, min_entropy=3.0),
    CharacterClass(
        "random_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_entropy=3.7,
    ),
)

# Known false positives of the entropy check. Each pattern must match a whole candidate.
ALLOW_LIST = (
    r"(?:[A-Z]?+[a-z]{3,}+|[A-Z]++(?![a-z])(?=[+/_-]|$)|[a-z]{1,2}+(?=[+/_-])|[+/_-][0-9]*+)++",  # words, names, paths
    r"[0-9]+",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",  # UUIDs
    r"sha(?:1|256|384|512)-.*",  # integrity digests
    r"(?i:.*(?:example|placeholder|changeme|xxxxxx|abcdefgh|01234567).*)",
)


@dataclass(frozen=True)
class Scanner:
    """Secret detection rules. The allow-list applies only to entropy candidates, never to pattern matches.

    With ``whole_matches``, a pattern's span covers the full regex match, such as the key name before a password.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: str) -> str:
        """Build SQL for the ``kind, start, stop`` of every secret in a non-null text, sorted by start, then rule order."""
        kinds = [detector.kind for detector in (*self.shapes, *self.classes)]
        span_exprs = [
            self._shape_spans(text, rule, rank) for rank, rule in enumerate(self.shapes)
        ]
        if self.classes:
            # Scan the text once for the few long runs that contain the candidates of every class.
            alphabet = "".join(char_class.alphabet for char_class in self.classes)
            long_runs = _matches(
                text,
                _char_run_pattern(
                    alphabet, min(char_class.window for char_class in self.classes)
                ),
            )
            class_exprs = (
                self._class_spans(
                    text, "runs", char_class, kinds.index(char_class.kind)
                )
                for char_class in self.classes
            )
            span_exprs.append(
                let(
                    "runs",
                    f"array_join({long_runs}, '\\n')",
                    f"concat({', '.join(class_exprs)})",
                )
            )
        span_struct = f"named_struct('kind', array({literals(kinds)})[span.rank], 'start', span.start, 'stop', span.stop)"
        return f"transform(sort_array(concat({', '.join(span_exprs)})), span -> {span_struct})"

    def _shape_spans(self, text: str, rule: SecretPattern, rank: int) -> str:
        prefilter = (
            " OR ".join(
                f"contains({text}, {literal(substring)})" for substring in rule.clues
            )
            or "true"
        )
        secrets = _matches(text, rule.pattern, rule.group)
        length = f"if(length(secret) >= {rule.min_length}, length({'hit' if self.whole_matches else 'secret'}), 0)"
        if self.whole_matches:
            lengths = f"zip_with({secrets}, {_matches(text, rule.pattern)}, (secret, hit) -> {length})"
        else:
            lengths = f"transform({secrets}, secret -> {length})"
        return _match_spans_sql(
            text, rule.pattern, f"if({prefilter}, {lengths}, array())", rank
        )

    def _class_spans(
        self, text: str, runs: str, char_class: CharacterClass, rank: int
    ) -> str:
        pattern = _char_run_pattern(char_class.alphabet, char_class.window)
        is_allowed = (
            f"candidate RLIKE {literal('^(?:' + '|'.join(self.allow_list) + ')$')}"
        )
        threshold = char_class.min_entropy
        is_random = (
            f"{peak_entropy('candidate', char_class, threshold)} >= {threshold - 1e-9}D"
        )
        length = f"CASE WHEN {is_allowed} THEN 0 WHEN {is_random} THEN length(candidate) ELSE 0 END"
        return _match_spans_sql(
            text,
            pattern,
            f"transform({_matches(runs, pattern)}, candidate -> {length})",
            rank,
        )


def peak_entropy(
    candidate: str, char_class: CharacterClass, stop_threshold: float | None = None
) -> str:
    """Build SQL for the maximum entropy of any full window of a string over the class's alphabet.

    With counts c, a window of w characters has entropy ``log2(w) - sum(c * log2(c)) / w``. Each step
    updates the counts of the incoming and outgoing characters and adjusts the sum by two precomputed deltas.
    The scan stops early once the entropy exceeds ``stop_threshold``.
    """
    window_size = char_class.window
    weights = [
        count * math.log2(count) if count else 0.0 for count in range(window_size + 1)
    ]
    deltas = f"array({', '.join(f'{curr - prev}D' for prev, curr in zip(weights, weights[1:]))})"
    symbols = f"transform({_matches(candidate, '.')}, letter -> instr({literal(char_class.alphabet)}, letter) - 1)"
    window_updates = f"""transform(symbols, (symbol, i) -> named_struct(
        'enters', symbol, 'leaves', coalesce(get(symbols, i - {window_size}), -1), 'is_full', i >= {window_size - 1}))"""
    initial_state = f"named_struct('counts', array_repeat(0, {len(char_class.alphabet)}), 'total', 0D, 'least', double('inf'))"
    outgoing_delta = f"coalesce(get({deltas}, get(state.counts, move.leaves) - 1), 0D)"
    next_state = """named_struct(
        'counts', transform(state.counts, (n, slot) -> n + int(slot = move.enters) - int(slot = move.leaves)),
        'total', total,
        'least', if(move.is_full, least(state.least, total), state.least))"""
    step = let(
        "total",
        f"state.total + {deltas}[state.counts[move.enters]] - {outgoing_delta}",
        next_state,
    )
    should_stop = (
        "false"
        if stop_threshold is None
        else f"state.least < {window_size * (math.log2(window_size) - stop_threshold)}D"
    )
    merge_fn = f"(state, move) -> if({should_stop} OR move.enters = move.leaves, state, {step})"
    return let(
        "symbols",
        symbols,
        f"log2({window_size}) - aggregate({window_updates}, {initial_state}, {merge_fn}).least / {window_size}",
    )


def find_secrets(
    docs: DataFrame,
    scanner: Scanner = Scanner(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, spans`` locating the secrets in every row, regardless of its id. Null text has no spans.

    Spans are zero-based code point offsets with ``stop`` exclusive. Spans of different kinds may overlap. Long
    texts are not truncated, and duplicate rows are preserved. Empty input returns no rows, and other columns are
    ignored, regardless of name.
    """
    texts = docs.select(
        column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
    )
    return texts.selectExpr("doc_id", once(spans=scanner.spans("text")))


def mask_secrets(
    docs: DataFrame,
    scanner: Scanner = Scanner(),
    mask: str = "[REDACTED]",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with ``mask``.

    All rows and columns are preserved, regardless of column names. Rows without a secret, including those with
    null text, are unchanged. In masked rows, ``length_col``, if given, is updated to the new character count.
    """
    scanned = packed(docs, text_or_empty(text_col).alias("text")).selectExpr(
        "*", once(spans=scanner.spans("text"))
    )
    # Slice a character array, because each substring call would rescan the text from the start.
    gap = "array_join(slice(letters, reach[i] + 1, span.start - reach[i]), '')"
    segments = f"transform(spans, (span, i) -> if(span.start >= reach[i], concat({gap}, {literal(mask)}), ''))"
    joined = f"concat(array_join({segments}, ''), substring(text, element_at(reach, -1) + 1))"
    masked = let(
        "reach",
        _prefix_scan_sql("array_prepend(spans.stop, 0)", "greatest({}, {})"),
        joined,
    )
    masked = let("letters", "split(text, '')", masked)
    scanned = scanned.selectExpr(
        "row", f"if(size(spans) > 0, {masked}, NULL) AS masked"
    )

    updated_cols = {text_col: col("masked"), length_col: F.length("masked")}
    original_cols = {name: col(f"row.{quoted(name)}") for name in docs.columns}
    return scanned.select(
        *(
            (
                coalesce(updated_cols[name], value).alias(name)
                if name in updated_cols
                else value
            )
            for name, value in original_cols.items()
        )
    )


def _matches(text: str, pattern: str, group: int = 0) -> str:
    return f"regexp_extract_all({text}, {literal(pattern)}, {group})"


def _char_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _match_spans_sql(text: str, pattern: str, lengths: str, rank: int) -> str:
    """Build SQL for the ``start, rank, stop`` of secrets, given the length of the secret ending each match (0 if none).

    Spark does not expose match positions, so they are computed as a running sum of match and gap lengths.
    """
    gaps = f"split({text}, {literal(pattern)})"
    strides = f"zip_with({gaps}, {_matches(text, pattern)}, (gap, hit) -> length(gap) + length(hit))"
    spans = f"transform(lengths, (n, i) -> named_struct('start', stops[i] - n, 'rank', {rank}, 'stop', stops[i]))"
    non_empty_spans = let(
        "stops",
        _prefix_scan_sql(strides, "{} + {}"),
        f"filter({spans}, span -> span.start < span.stop)",
    )
    return let(
        "lengths", lengths, f"if(array_max(lengths) > 0, {non_empty_spans}, array())"
    )


def _prefix_scan_sql(values: str, combine: str) -> str:
    """Build SQL for an inclusive prefix scan of an array under ``combine``, in log n passes that double the stride."""
    previous = "totals[at - shiftleft(1, pass)]"
    scan_step = f"transform(totals, (x, at) -> if(at < shiftleft(1, pass), x, {combine.format('x', previous)}))"
    passes = "sequence(0, int(log2(size(terms) + 1)))"
    return let(
        "terms", values, f"aggregate({passes}, terms, (totals, pass) -> {scan_step})"
    )
