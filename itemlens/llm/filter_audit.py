"""Audit how document filters interact by counting what each one removes under every filter ordering.

The corpus is scanned once to evaluate every filter on every document. Each group (``part``) is then
aggregated into a contingency tensor with one axis per filter: index 0 counts the documents that pass,
and index 1 those that fail. Every metric of every step is a contraction of that tensor with a "pass",
"fail" or "all" selector along each axis, so per-document work is independent of the number of orderings.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from itemlens.errors import InvalidInputError
from itemlens.functions.sql import literal, once, quoted
from itemlens.kernels.rows import flatten_list_array
from itemlens.llm.rows import join_lookup, column, text_or_empty
from itemlens.staging import stage

# Sentinel condition: a row fails if any row in the table has the same text and a smaller id.
DUPLICATE_FILTER = "later copy"

# Failure conditions, as SQL predicates over a document's ``text`` and ``words``.
QUALITY_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * length(regexp_replace(text, '[^A-Z]++', '')) > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": DUPLICATE_FILTER,
}

# Document categories whose removals are counted separately, as SQL predicates over the labels table.
QUALITY_LABELS = {"good": "quality = 1", "toxic": "toxic = 1"}

# Seven filters already produce 35,280 rows per part.
MAX_FILTERS = 7

_PASS, _FAIL, _ALL = range(3)
_SELECTORS = np.array([[1, 0], [0, 1], [1, 1]])
_ROWS_AT_ONCE = 1 << 16


def audit_filters(
    docs: DataFrame,
    labels: DataFrame | None = None,
    filters: Mapping[str, str] = QUALITY_FILTERS,
    label_conditions: Mapping[str, str] = QUALITY_LABELS,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` (the filters' letters) and 1-based ``step``, including zeros.

    Each row counts the part's documents that are ``kept`` after the step, ``removed`` by it, ``redundant`` (failing
    its filter but already removed) and ``unique_fails`` (failing only its filter). For each of ``label_conditions``,
    ``<label>_lost`` counts the removed documents whose id has a row in ``labels`` that satisfies it. ``shapley`` sums
    the filter's removals over all orderings; divide by the number of orderings to get its Shapley value.

    Null texts and parts are treated as empty strings, and a null condition passes. Very long texts are evaluated
    in full. Repeated rows count separately, and rows with the same id are not duplicates of each other. A row with
    a null id has no labels and is excluded from duplicate detection. Empty input produces no rows, and other columns
    are ignored, regardless of their names.
    """
    if not 1 <= len(filters) <= MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise InvalidInputError(
            f"An audit takes 1 to {MAX_FILTERS} filters, each named by one letter."
        )
    letters, label_conditions = "".join(filters), (
        {} if labels is None else dict(label_conditions)
    )
    evaluated = _evaluate_filters(
        docs, list(filters.values()), id_col, text_col, part_col
    )
    if label_conditions:
        label_masks = labels.select(
            column(id_col).alias("doc_id"),
            expr(f"{_bits([*label_conditions.values()])} AS marks"),
        )
        doc_labels = (
            label_masks.where("marks != 0")
            .groupBy("doc_id")
            .agg(expr("bit_or(marks) AS marks"))
        )
        evaluated = join_lookup(evaluated, stage(doc_labels), ["doc_id"])

    count_exprs = [
        "count(1)",
        *(
            f"count_if(getbit(marks, {bit}) = 1)"
            for bit in reversed(range(len(label_conditions)))
        ),
    ]
    cell_counts = evaluated.groupBy("part", "cell").agg(
        expr(f"array({', '.join(count_exprs)}) AS tallies")
    )
    parts = cell_counts.groupBy("part").agg(
        expr("collect_list(struct(cell, tallies)) AS filled")
    )
    metric_names = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *(f"{label}_lost" for label in label_conditions),
        "shapley",
    ]

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = _FilterSteps(letters)
        chunk_size = max(_ROWS_AT_ONCE // len(steps.names), 1)
        for chunk in (
            batch.slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        ):
            part_indices, step_indices = np.indices(
                (len(chunk), len(steps.names))
            ).reshape(2, -1)
            counts = (
                metric.ravel()
                for metric in steps.figures(_build_count_tensors(chunk, len(letters)))
            )
            columns = [
                chunk["part"].take(part_indices),
                *steps.names.take(step_indices).columns,
                *counts,
            ]
            yield pa.record_batch(
                columns, ["part", *steps.names.column_names, *metric_names]
            )

    schema = f"part string, filter_order string, step int, {', '.join(f'{quoted(name)} bigint' for name in metric_names)}"
    return parts.selectExpr(
        "part", "filled.cell", "flatten(filled.tallies) AS tallies"
    ).mapInArrow(compute_metrics, schema)


def _evaluate_filters(
    docs: DataFrame,
    conditions: Sequence[str],
    id_col: str,
    text_col: str,
    part_col: str,
) -> DataFrame:
    """Return ``doc_id, part, cell`` for every row. ``cell`` is a bitmask of failed filters, highest bit first."""
    normalized = docs.select(
        column(id_col), text_or_empty(part_col), text_or_empty(text_col)
    ).toDF("doc_id", "part", "text")
    predicate_mask = _bits(
        [
            "false" if condition == DUPLICATE_FILTER else condition
            for condition in conditions
        ]
    )
    tokenized = normalized.selectExpr(
        "*", once(words=f"regexp_extract_all(text, {literal(r'\S+')}, 0)")
    )
    evaluated = tokenized.selectExpr(
        "doc_id",
        "part",
        f"{predicate_mask} AS cell",
        "unhex(sha2(text, 256)) AS digest",
    )
    if DUPLICATE_FILTER not in conditions:
        return evaluated.drop("digest")

    evaluated = stage(evaluated).frame
    digest_groups = evaluated.groupBy("digest").agg(
        expr("min(doc_id) AS first_id"), expr("count(1) AS count")
    )
    duplicate_mask = _bits(
        [
            "doc_id > first_id" if condition == DUPLICATE_FILTER else "false"
            for condition in conditions
        ]
    )
    joined = join_lookup(evaluated, stage(digest_groups.where("count > 1")), ["digest"])
    return joined.selectExpr("doc_id", "part", f"cell + {duplicate_mask} AS cell")


def _bits(conditions: Sequence[str]) -> str:
    return " + ".join(
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(reversed(conditions))
    )


def _build_count_tensors(parts: pa.RecordBatch, num_filters: int) -> np.ndarray:
    """Build dense counts indexed by category (all documents, then each label), part, and pass/fail for each filter."""
    cells, cells_per_part = flatten_list_array(parts["cell"])
    cell_counts = flatten_list_array(parts["tallies"])[0].reshape(len(cells), -1).T
    counts = np.zeros((len(cell_counts), len(parts), 1 << num_filters), np.int64)
    counts[:, np.repeat(np.arange(len(parts)), cells_per_part), cells] = cell_counts
    return counts.reshape(len(cell_counts), len(parts), *[2] * num_filters)


class _FilterSteps:
    """The steps of all filter orderings, with masks for each step's current and preceding filters."""

    def __init__(self, letters: str):
        orders = ["".join(order) for order in permutations(letters) for _ in letters]
        step_indices = np.arange(len(orders), dtype=np.int32) % len(letters)
        positions = np.array(
            [[order.index(letter) for letter in letters] for order in orders]
        )
        self.names = pa.record_batch({"filter_order": orders, "step": step_indices + 1})
        self.is_own = positions == step_indices[:, None]
        self.is_earlier = positions < step_indices[:, None]

    def figures(self, tensors: np.ndarray) -> list[np.ndarray]:
        """Compute the ``audit_filters`` metrics in column order, each indexed by part and step."""
        doc_counts, *label_counts = tensors
        removed = self._count(doc_counts, earlier=_PASS, own=_FAIL, later=_ALL)
        return [
            self._count(doc_counts, earlier=_PASS, own=_PASS, later=_ALL),
            removed,
            self._count(doc_counts, earlier=_ALL, own=_FAIL, later=_ALL) - removed,
            self._count(doc_counts, earlier=_PASS, own=_FAIL, later=_PASS),
            *(
                self._count(tensor, earlier=_PASS, own=_FAIL, later=_ALL)
                for tensor in label_counts
            ),
            removed @ self.is_own @ self.is_own.T,
        ]

    def _count(
        self, tensor: np.ndarray, earlier: int, own: int, later: int
    ) -> np.ndarray:
        selector_ids = np.select([self.is_earlier, self.is_own], [earlier, own], later)
        part_axis, step_axis, *filter_axes = range(2 + selector_ids.shape[1])
        selectors = (
            operand
            for axis, ids in zip(filter_axes, selector_ids.T)
            for operand in (_SELECTORS[ids], [step_axis, axis])
        )
        return np.einsum(
            tensor, [part_axis, *filter_axes], *selectors, [part_axis, step_axis]
        )
