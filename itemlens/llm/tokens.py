"""Count document tokens and attribute them to sections or fields by character offset.

Tokenizing each section separately gives different totals from what a model sees, because tokens merge across
boundaries. Instead, each document is encoded once in full. Token spans are interval-joined to sections within
the task, and an attribution rule assigns the tokens that cross a boundary. No shuffle is required.
"""

import base64
import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from itemlens.errors import InvalidInputError, MissingInputError
from itemlens.llm.buffers import expand_group_indices
from itemlens.llm.rows import column, text_or_empty

# Pre-tokenization pattern for byte-level BPE. The atomic group does not affect matches;
# it prevents a stack overflow in the regex engine on very long runs of whitespace.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{64}(?=\s\s))*\s+(?!\S)|\s+"""

# How to attribute a token that crosses a boundary: to the section containing its first character, to the section
# with the largest overlap (ties go to the earlier one), or to each section in proportion to its character overlap.
ATTRIBUTION_RULES = ("first", "largest", "proportional")

_SECTION_TYPE = pa.struct(
    {"start": pa.int32(), "stop": pa.int32(), "tokens": pa.float64()}
)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE encoder and the byte length of each token."""

    encoding: Any
    token_bytes: np.ndarray

    @classmethod
    def load(
        cls,
        name: str = "byte_bpe_multi_50k.tiktoken",
        folder: str | None = None,
        pattern: str = WORD_PATTERN,
    ) -> "Vocabulary":
        """Load a BPE rank file from ``folder`` (default: ``TOKENIZER_DIR``). Only the driver needs the file."""
        import tiktoken

        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if not path.is_file():
            raise MissingInputError(
                f"Vocabulary not found: {path}. Give its folder or set TOKENIZER_DIR."
            )
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in re.findall(rb"(\S+) (\d+)", path.read_bytes())
        }
        token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        token_bytes[list(ranks.values())] = list(map(len, ranks))
        return cls(
            tiktoken.Encoding(
                name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            ),
            token_bytes,
        )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and stop offsets in code points. A token with part of a character spans all of it."""
        byte_offsets = np.append(
            0,
            self.token_bytes[
                self.encoding.encode_to_numpy(text, disallowed_special=())
            ].cumsum(),
        )
        starts = byte_offsets[:-1]
        stops = byte_offsets[1:]
        if byte_offsets[-1] == len(text):
            return starts, stops
        continuation_offsets = np.flatnonzero(
            np.frombuffer(text.encode(), np.uint8) >> 6 == 0b10
        )
        return starts - continuation_offsets.searchsorted(
            starts, "right"
        ), stops - continuation_offsets.searchsorted(stops)


def count_by_section(
    docs: DataFrame,
    vocabulary: Vocabulary,
    separator: str = r"\n+",
    rule: str = "largest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_tokens, n_crossing, sections`` for every input row, regardless of its id.

    A section ends after each match of ``separator``. ``sections`` lists each section's ``start, stop`` in code
    points and its ``tokens``, which sum to ``n_tokens``. ``n_crossing`` counts the tokens that cross a boundary
    and are attributed by ``rule``. Null or empty text has no tokens or sections. Special tokens are encoded as
    ordinary text. Long texts are not truncated, and duplicate rows are preserved. Empty input returns no rows,
    and other columns are ignored regardless of their names.
    """
    separator_regex = re.compile(separator)

    def find_sections(text: str) -> tuple[str, list[int]]:
        return text, sorted(
            {len(text), *(match.end() for match in separator_regex.finditer(text))}
            - {0}
        )

    return _count(
        docs.select(column(id_col), make_valid_utf8(text_or_empty(text_col))),
        find_sections,
        vocabulary,
        rule,
    )


def count_by_field(
    records: DataFrame,
    vocabulary: Vocabulary,
    fields: Sequence[str],
    separator: str = "\n",
    rule: str = "largest",
    id_col: str = "doc_id",
) -> DataFrame:
    """Count tokens as in ``count_by_section``, encoding each record as its ``fields`` joined by ``separator``.

    Each field is one section, in order, and includes the separator that follows it. Null fields are treated as empty.
    """

    def concat_fields(values: list[str]) -> tuple[str, np.ndarray]:
        text = separator.join(values)
        return text, np.minimum(
            np.cumsum([len(value) + len(separator) for value in values]), len(text)
        )

    fields_df = records.select(
        column(id_col),
        array(*(make_valid_utf8(text_or_empty(name)) for name in fields)),
    )
    return _count(fields_df, concat_fields, vocabulary, rule)


def attribute_tokens(
    starts: np.ndarray, stops: np.ndarray, boundaries: np.ndarray, rule: str
) -> tuple[np.ndarray, int]:
    """Return the token count per section between sorted ``boundaries`` and the number of tokens crossing a boundary."""
    token_counts = np.diff(starts.searchsorted(boundaries)).astype(float)
    # Crossing tokens range from the first that ends after a boundary to the first that starts at or after it (exclusive).
    first_crossing = stops.searchsorted(boundaries, "right")
    crossing_counts = starts.searchsorted(boundaries) - first_crossing
    if not crossing_counts.any():
        return token_counts, 0
    boundary_idx, local_idx = expand_group_indices(crossing_counts)
    crossing_tokens = np.unique(first_crossing[boundary_idx] + local_idx)
    if rule == "first":
        return token_counts, len(crossing_tokens)

    starts = starts[crossing_tokens]
    stops = stops[crossing_tokens]
    start_sections = boundaries.searchsorted(starts, "right") - 1
    token_idx, local_idx = expand_group_indices(
        boundaries.searchsorted(stops) - start_sections
    )
    section_idx = start_sections[token_idx] + local_idx
    overlaps = np.minimum(stops[token_idx], boundaries[section_idx + 1]) - np.maximum(
        starts[token_idx], boundaries[section_idx]
    )
    np.add.at(token_counts, start_sections, -1)
    if rule == "largest":
        np.add.at(
            token_counts,
            section_idx[np.lexsort((-overlaps, token_idx))[local_idx == 0]],
            1,
        )
    else:
        np.add.at(token_counts, section_idx, overlaps / (stops - starts)[token_idx])
    return token_counts, len(crossing_tokens)


def _count(
    df: DataFrame, layout_fn: Callable, vocabulary: Vocabulary, rule: str
) -> DataFrame:
    """Count tokens for ``(id, content)`` rows. ``layout_fn`` maps the content to a text and its section end offsets."""
    if rule not in ATTRIBUTION_RULES:
        raise InvalidInputError(
            f"Unknown rule {rule!r}; choose one of {', '.join(ATTRIBUTION_RULES)}."
        )
    df = df.toDF("doc_id", "content")
    count_fields = {
        "n_tokens": pa.int64(),
        "n_crossing": pa.int64(),
        "sections": pa.list_(_SECTION_TYPE),
    }
    schema = pa.schema({"doc_id": to_arrow_schema(df.schema).types[0], **count_fields})
    broadcast_vocabulary = df.sparkSession.sparkContext.broadcast(
        (vocabulary.encoding, vocabulary.token_bytes)
    )

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Vocabulary(*broadcast_vocabulary.value)
        for batch in filter(len, batches):
            totals, sections = [], []
            for content in batch["content"]:
                text, section_ends = layout_fn(content.as_py())
                (starts, stops), boundaries = encoder.spans(text), np.array(
                    [0, *section_ends], np.int32
                )
                token_counts, crossing_count = attribute_tokens(
                    starts, stops, boundaries, rule
                )
                totals.append((len(starts), crossing_count, len(token_counts)))
                sections.append((boundaries[:-1], boundaries[1:], token_counts))
            n_tokens, n_crossing, n_sections = np.array(totals, np.int64).T
            section_structs = pa.StructArray.from_arrays(
                [*map(np.concatenate, zip(*sections))], type=_SECTION_TYPE
            )
            section_lists = pa.ListArray.from_arrays(
                np.append(0, n_sections.cumsum()), section_structs
            )
            yield pa.record_batch(
                [batch["doc_id"], n_tokens, n_crossing, section_lists], schema=schema
            )

    return df.mapInArrow(count_tokens, from_arrow_schema(schema))
