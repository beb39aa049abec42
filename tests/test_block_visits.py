"""Tests that a task holds one streamed block at a time and returns the same hits regardless of block arrival order."""

import numpy as np
import pyarrow as pa
import pytest

from itemlens.kernels.blocks import Block
from itemlens.kernels.scoring import Scorer, dense_kernel
from itemlens.operators import blocks
from itemlens.operators.grid import serialise_table
from tests.brute_force import cosine_similarities, top_k
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "order, steps", [("VHHVV", "VHH..V..V.."), ("HVVVH", "HVVVH......")]
)
def test_streamed_block_is_scored_as_soon_as_resident_blocks_are_loaded(
    monkeypatch, order, steps
):
    rng = np.random.default_rng(0)
    events = []
    original_meet = Block.meet
    queries = rng.normal(size=(40, 8))
    targets = rng.normal(size=(60, 8))
    tables_by_side = {
        "H": pa.table(
            {
                "id": np.arange(40),
                "vector": list(queries),
                "k": [3] * 40,
                "floor": [-2.0] * 40,
            }
        ),
        "V": pa.table({"id": np.arange(60), "vector": list(targets)}),
    }

    def generate_blocks():
        for side in order:
            block_id = events.count(side)
            events.append(side)
            yield side == "V", block_id, serialise_table(
                tables_by_side[side].slice(20 * block_id, 20)
            )

    monkeypatch.setattr(
        Block, "meet", lambda *pair: events.append(".") or original_meet(*pair)
    )
    schedule = [
        (False, 0, []),
        (False, 1, []),
        *((True, block_id, [0, 1]) for block_id in range(3)),
    ]
    hits = pa.Table.from_batches(
        blocks._score_block_pairs(
            generate_blocks(), schedule, Scorer(dense_kernel, skip_self=False)
        )
    )
    assert "".join(events) == steps
    assert_same_rows(
        hits.drop_columns("k"),
        top_k(cosine_similarities(queries, targets), 3, skip_self=False),
    )
