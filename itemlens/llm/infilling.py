"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022): move a text's middle span to the end.

Candidate split offsets for each batch are stored in one Roaring-style bitmap (see ``roaring``).
Two rank queries give a text's unit count, and two select queries give its split points. Sampling depends
only on the seed and document id, so reruns and task retries are deterministic. No shuffle is required.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    instr,
    length,
    make_valid_utf8,
    substring,
    when,
)

from itemlens.conventions import SEED
from itemlens.errors import InvalidInputError
from itemlens.functions.sql import literal, once
from itemlens.llm.buffers import flatten_to_bytes, slice_batches
from itemlens.llm.roaring import OffsetSet
from itemlens.llm.rows import column, text_or_empty

UNITS = ("token", "line", "character")

# Segment order for each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class InfillingConfig:
    """Sampling rates, split unit and sentinel tokens for the FIM transformation.

    ``percent`` of the texts are transformed, and ``spm_percent`` of those use the suffix-first format. A ``token``
    is a word with its leading ASCII whitespace, or the text's trailing whitespace. A ``line`` includes its newline.
    """

    percent: int = 50
    spm_percent: int = 80
    unit: str = "token"
    seed: int = SEED
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNITS or not (
            0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100
        ):
            raise InvalidInputError(
                f"The unit is one of {', '.join(UNITS)}, and a percentage from 0 to 100: {self}"
            )
        tail_pairs = (
            (a[offset:], b)
            for a, b in product(self.sentinels, repeat=2)
            for offset in range(1, len(a))
        )
        is_nested = any(a in b for a, b in permutations(self.sentinels, 2))
        if is_nested or any(sentinel.startswith(tail) for tail, sentinel in tail_pairs):
            raise InvalidInputError(
                f"Sentinels that can overlap could not be found again: {self.sentinels}"
            )

    @property
    def sentinels(self) -> tuple[str, str, str]:
        return self.prefix, self.suffix, self.middle


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply FIM and return ``doc_id, units, form, prefix_chars, middle_chars, text`` for every row.

    Both split points are sampled uniformly from the ``units + 1`` boundaries; if they are equal, the middle is empty.
    ``form`` is ``psm``, ``spm`` or ``plain``. The two lengths are in code points, and are null for plain texts,
    which are left unchanged. Use ``restore_original_text`` to invert the transformation.

    Null texts are treated as empty. Empty texts and texts containing a sentinel stay plain, and malformed UTF-8
    is replaced with U+FFFD. There is no text length limit. A null id is treated as the empty string, and
    duplicate rows get identical results. Empty input returns no rows. Other columns are ignored, regardless of name.
    """

    @arrow_udf("units bigint, prefix_chars bigint, middle_chars bigint")
    def split_lengths_udf(
        texts: pa.Array, first_hashes: pa.Array, second_hashes: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch(
            {"text": texts, "one": first_hashes, "other": second_hashes}
        )
        return pa.concat_arrays(
            [
                _compute_split_lengths(chunk, config.unit)
                for chunk in slice_batches([batch], "text")
            ]
        )

    texts_df = docs.select(
        column(id_col).alias("doc_id"),
        make_valid_utf8(text_or_empty(text_col)).alias("text"),
    )
    digest = f"sha2(concat('{config.seed}:', coalesce(string(doc_id), '')), 256)"
    hash_exprs = [
        f"bigint(conv(substr({digest}, {1 + 8 * i}, 8), 16, 10))" for i in range(4)
    ]
    has_sentinel = " OR ".join(
        f"contains(text, {literal(sentinel)})" for sentinel in config.sentinels
    )
    form_expr = f"""CASE WHEN text = '' OR {hash_exprs[2]} % 100 >= {config.percent} OR {has_sentinel} THEN 'plain'
        WHEN {hash_exprs[3]} % 100 < {config.spm_percent} THEN 'spm' ELSE 'psm' END"""
    splits_df = texts_df.withColumn(
        "cut", split_lengths_udf("text", *map(F.expr, hash_exprs[:2]))
    ).selectExpr("*", once(form=form_expr))

    segment_exprs = {
        "prefix": "left(text, int(cut.prefix_chars))",
        "middle": "substr(text, int(cut.prefix_chars) + 1, int(cut.middle_chars))",
        "suffix": "substr(text, int(cut.prefix_chars + cut.middle_chars) + 1)",
    }
    tagged_exprs = {
        name: f"{literal(getattr(config, name))}, {expr}"
        for name, expr in segment_exprs.items()
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN concat({', '.join(map(tagged_exprs.get, order))})"
        for name, order in FIM_FORMATS.items()
    )
    length_exprs = (
        f"if(form = 'plain', NULL, cut.{name}) AS {name}"
        for name in ("prefix_chars", "middle_chars")
    )
    return splits_df.selectExpr(
        "doc_id",
        "cut.units",
        "form",
        *length_exprs,
        f"CASE form {when_clauses} ELSE text END AS text",
    )


def restore_original_text(
    text: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Invert ``fill_in_middle`` using only ``form`` and the sentinels in ``text``."""
    original = text
    for name, order in FIM_FORMATS.items():
        positions = [instr(text, getattr(config, segment)) for segment in order]
        starts = [
            position + len(getattr(config, segment))
            for segment, position in zip(order, positions)
        ]
        ends = [*positions[1:], length(text) + 1]
        segments = {
            segment: substring(text, start, end - start)
            for segment, start, end in zip(order, starts, ends)
        }
        restored = concat(segments["prefix"], segments["middle"], segments["suffix"])
        original = when(form == name, restored).otherwise(original)
    return original


def _compute_split_lengths(batch: pa.RecordBatch, unit: str) -> pa.StructArray:
    data, _ = flatten_to_bytes(batch["text"])
    # Keep only the lead byte of each code point, which is enough to detect ASCII whitespace.
    lead_bytes = data[data & 0xC0 != 0x80]
    text_offsets = np.append(
        0, np.cumsum(pc.utf8_length(batch["text"]).to_numpy(), dtype=np.int64)
    )
    is_boundary = np.ones(len(lead_bytes) + 1, bool)
    if unit == "token":
        is_space = (lead_bytes == 0x20) | (lead_bytes >= 0x09) & (lead_bytes <= 0x0D)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    elif unit == "line":
        is_boundary[1:] = lead_bytes == 0x0A
    is_boundary[text_offsets] = True

    boundaries = OffsetSet(is_boundary)
    start_ranks = boundaries.rank(text_offsets)
    unit_counts = np.diff(start_ranks)
    split_indices = np.sort(
        [batch[name].to_numpy() % (unit_counts + 1) for name in ("one", "other")],
        axis=0,
    )
    left, right = boundaries.select((start_ranks[:-1] + split_indices).ravel()).reshape(
        2, -1
    )
    lengths = {
        "units": unit_counts,
        "prefix_chars": left - text_offsets[:-1],
        "middle_chars": right - left,
    }
    return pa.record_batch(lengths).to_struct_array()
