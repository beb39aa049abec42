"""Tests that blocks multiply only slices with an eligible pair, and mask only those that also have an ineligible pair."""

import numpy as np
import pyarrow as pa

from itemlens.kernels import blocks
from itemlens.kernels.scoring import Scorer, dense_kernel, unfit_substitutes
from tests.brute_force import cosine_similarities, top_k
from tests.support import assert_same_rows


def test_skips_slices_with_different_class_or_out_of_range_level(monkeypatch):
    multiplied_slices = []
    original_screens = blocks.Block._screens

    def spy_screens(block, other):
        screen = original_screens(block, other)
        return lambda *slices: multiplied_slices.append(slices) or screen(*slices)

    monkeypatch.setattr(blocks, "_ROWS_AT_ONCE", 16)
    monkeypatch.setattr(blocks.Block, "_screens", spy_screens)
    points = np.random.default_rng(0).normal(size=(640, 8)).round(1)
    classes = [""] * 10 + [None] * 210 + ["Mago"] * 210 + ["mago"] * 210
    levels = np.append(
        np.arange(10), np.tile(np.repeat([np.nan, 0, 20, 40.5, 60, 100], 35), 3)
    )
    tolerances = np.where(np.arange(640) % 97, 20.0, 60.0)
    attributes = {
        "voc": classes,
        "level": pa.array(levels, from_pandas=True),
        "tolerance": tolerances,
    }
    table = pa.table(
        {
            "id": np.arange(640),
            "vector": list(points),
            "k": [3] * 640,
            "floor": [-2.0] * 640,
            **attributes,
        }
    )
    scorer = Scorer(dense_kernel, barring=unfit_substitutes)
    left, right = (
        blocks.build_block(part, scorer) for part in (table[:330], table[330:])
    )
    for query_block, candidate_block in ((left, left), (right, right), (right, left)):
        query_block.meet(candidate_block)

    is_eligible = np.array(
        [[base in ("", candidate) for candidate in classes] for base in classes]
    )
    is_eligible &= ~(np.abs(levels[:, None] - levels) > tolerances[:, None])
    hits = pa.Table.from_batches([left.hits(), right.hits()]).drop_columns("k")
    assert_same_rows(
        hits,
        top_k(np.where(is_eligible, cosine_similarities(points, points), np.nan), 3),
    )
    assert len(multiplied_slices) < 0.4 * 41 * 42 / 2
