"""Rule-based tokenizer for normalized text that splits numbers from symbols and units: ``12oz``, ``+5%``, ``3+1``.

Each space-delimited segment is split by the first matching rule, and the resulting segments are split recursively:

0. An exception uses its predefined tokens and is not split further.
1. Prefix: split off a leading ``%``, or a leading ``+`` that is not followed by a digit.
2. Suffix: split off a trailing ``%``, ``+`` or unit that directly follows a digit.
3. Infix: split around the first ``+`` between two digits.

Each rule is one pass over the whole text that inserts split markers; the suffix rule runs on the reversed text. Only
units that contain a digit produce segments that need an earlier rule reapplied. The number of passes depends only on
the units, so the runtime is linear regardless of text or segment length.
"""

import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from itemlens.errors import InvalidInputError
from itemlens.functions.sql import literal, literals, once, quoted

# Units of weight, length, area and volume.
UNITS = (
    *("oz", "lb", "mg", "g", "kg", "t"),
    *(
        unit + power
        for unit in ("mm", "cm", "dm", "m", "km")
        for power in ("", "²", "³")
    ),
)

# Normalized text never contains this character, so it can safely mark token boundaries.
_SPLIT_MARKER = "|"
_START = "(?<![^ |])"
_INSIDE = "[^ |]"
_END = "(?![^ |])"


@dataclass(frozen=True)
class RuleTokenizer:
    """Rule-based tokenizer with optional extra units and ``exceptions``, which map segments to predefined tokens."""

    extra_units: Sequence[str] = ()
    exceptions: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self):
        for unit in self.extra_units:
            if not unit.isalnum() or unit != unit.lower():
                raise InvalidInputError(
                    f"A unit is made of lower-case letters and numbers, unlike {unit!r}."
                )
        for segment, tokens in self.exceptions.items():
            if (
                "".join(tokens) != segment
                or not all(tokens)
                or not re.fullmatch(f"{_INSIDE}+", segment)
            ):
                raise InvalidInputError(
                    f"{list(tokens)} is not a split of the single piece {segment!r}."
                )

    def spaced(self, text_sql: str) -> str:
        """Return SQL that tokenizes normalized text and joins the tokens with single spaces."""
        return f"replace({self._marked(text_sql)}, '{_SPLIT_MARKER}', ' ')"

    def token_rows(self, df: DataFrame, column: str) -> DataFrame:
        """Explode a normalized text column into one row per ``token``, dropping the original column.

        ``token_no`` is 1-based, and ``start_at`` is the 0-based offset in code points.
        """
        text_sql = quoted(column)
        space_offsets = (
            f"transform({_char_positions_sql(text_sql, ' ')}, place -> place + 1)"
        )
        split_offsets = f"transform({_char_positions_sql('_marked', _SPLIT_MARKER)}, (place, earlier_cuts) -> place - earlier_cuts)"
        offsets = f"sort_array(concat(array(0), {space_offsets}, if(_marked = {text_sql}, array(), {split_offsets})))"
        marked_df = df.where(f"{text_sql} != ''").selectExpr(
            "*", once(_marked=self._marked(text_sql))
        )
        tokens_sql = f"zip_with(split(_marked, '[ |]'), {offsets}, (token, start_at) -> struct(token, start_at))"
        tokens_df = marked_df.selectExpr(
            f"* EXCEPT ({text_sql}, _marked)",
            f"posexplode({tokens_sql}) AS (_place, _token)",
        )
        return tokens_df.selectExpr(
            "* EXCEPT (_place, _token)", "_place + 1 AS token_no", "_token.*"
        )

    def _marked(self, text_sql: str) -> str:
        prefix_pattern = literal(
            rf"{_segment_start_pattern(self.exceptions)}(%|\+(?![0-9]))(?={_INSIDE})"
        )
        infix_pattern = literal(
            rf"{_segment_start_pattern(self.exceptions)}({_INSIDE}*?[0-9])\+(?=[0-9])"
        )
        marked_sql = self._without_endings(
            f"regexp_replace({text_sql}, {prefix_pattern}, '$1|')"
        )
        marked_sql = f"regexp_replace({marked_sql}, {infix_pattern}, '$1|+|')"
        return self._with_fixed_splits(
            self._without_endings(marked_sql) if self._most_digits else marked_sql
        )

    @property
    def _most_digits(self) -> int:
        return max(
            (len(re.findall("[0-9]", unit)) for unit in self.extra_units), default=0
        )

    def _without_endings(self, marked_sql: str) -> str:
        """Split off suffixes repeatedly, longest match first. Additional passes split the suffixes themselves."""
        suffixes = sorted(("%", "+", *UNITS, *self.extra_units), key=len, reverse=True)
        suffix_pattern = literal(
            f"{_segment_start_pattern(_reverse_strings(self.exceptions))}({_alternation_pattern(_reverse_strings(suffixes))})(?=[0-9])"
        )
        reversed_sql = f"reverse({marked_sql})"
        for _ in range(self._most_digits + 1):
            reversed_sql = f"regexp_replace({reversed_sql}, {suffix_pattern}, '$1|')"
        return f"reverse({reversed_sql})"

    def _with_fixed_splits(self, marked_sql: str) -> str:
        if not self.exceptions:
            return marked_sql
        map_args = literals(
            arg
            for segment, tokens in self.exceptions.items()
            for arg in (segment, _SPLIT_MARKER.join(tokens))
        )
        parts_sql = f"regexp_extract_all({marked_sql}, '[ |]|{_INSIDE}+', 0)"
        return f"array_join(transform({parts_sql}, part -> coalesce(try_element_at(map({map_args}), part), part)), '')"


def _segment_start_pattern(exceptions: Collection[str]) -> str:
    """Return a regex for the start of a segment, or of its remainder after the last split, skipping exceptions."""
    return rf"(?:\G|{_START})" + (
        f"(?!{_alternation_pattern(exceptions)}{_END})" if exceptions else ""
    )


def _reverse_strings(strings: Iterable[str]) -> list[str]:
    return [string[::-1] for string in strings]


def _alternation_pattern(alternatives: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, alternatives))})"


def _char_positions_sql(text_sql: str, character: str) -> str:
    return f"array_remove(transform(split({text_sql}, ''), (each, place) -> if(each = '{character}', place, -1)), -1)"
