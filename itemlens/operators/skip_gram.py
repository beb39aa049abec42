"""Train word vectors using skip-gram with negative sampling (Mikolov et al., 2013), with the weights in a DataFrame.

The corpus is read once to count term co-occurrences. Terms are assigned to blocks round-robin, which partitions the
counts into a grid of cells. Cells on the same diagonal share no vectors, so each runs in its own task with only
the two blocks it updates (Gemulla et al., 2011), and an epoch iterates over all diagonals. Vectors are never
averaged, broadcast or collected, and the result does not depend on the partitioning.

Each diagonal rewrites all weights, so larger corpora shard each cell across several tasks before using a finer
grid. Each task owns one shard of a block's terms, reads the other block in place, and trains its own vectors
against it. In this mode, weights are stored in single precision and are not shuffled between diagonals.

MLlib's ``Word2Vec`` is not used: it holds all weights on one machine and has no negative sampling.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from itemlens.conventions import SEED, VECTOR_DIM
from itemlens.errors import InvalidInputError
from itemlens.functions import text
from itemlens.kernels.rows import DenseRows, to_list_array, flatten_list_array
from itemlens.kernels.skip_gram import EmbeddingBlock, apply_adagrad_step
from itemlens.operators.grid import (
    bundled,
    deserialise_table,
    serialise_table,
    cross_join_partitions,
)
from itemlens.operators.joins import lookup_join
from itemlens.operators.ordering import with_offsets
from itemlens.operators.term_vectors import TermVectors
from itemlens.settings import TASK_ROWS, TILE_ROWS
from itemlens.sources.scratch import Scratch
from itemlens.staging import Staged, checkpoint, run_concurrently, stage

log = logging.getLogger(__name__)

_MIN_BLOCKS = 4
# Each shard's task reads its pairs plus one full block, so above this limit the grid uses more blocks instead.
_MAX_SHARDS = 32
_NOISE_POWER = 0.75
_WEIGHTS_SCHEMA = "side string, key bigint, noise double, travelled double, vector array<double>, loss double"


@dataclass(frozen=True)
class SkipGram:
    """Hyperparameters for training ``width``-dimensional word vectors.

    A term's contexts are the terms up to ``window`` positions away. Each pair is contrasted with ``negatives`` negative
    samples from the unigram distribution raised to the power 0.75. Each cell runs ``steps`` gradient steps per epoch.
    """

    width: int = VECTOR_DIM
    window: int = 5
    negatives: int = 5
    epochs: int = 4
    steps: int = 2
    learning_rate: float = 0.15
    seed: int = SEED

    def __post_init__(self):
        if (
            min(self.width - 1, self.window, self.negatives, self.epochs, self.steps)
            < 1
            or self.learning_rate <= 0
        ):
            raise InvalidInputError(f"Out of range: {self}")


class WordVectors(NamedTuple):
    """A ``term, occurrences, word_vector, context_vector`` table and the mean loss per pair for each epoch."""

    table: DataFrame
    losses: list[float]


def train_skip_gram(
    texts: DataFrame, model: TermVectors, training: SkipGram = SkipGram()
) -> WordVectors:
    """Train vectors for the vocabulary of ``model`` on ``id, text`` rows, ignoring out-of-vocabulary terms."""
    terms = stage(
        with_offsets(
            model.vocabulary.select("term", "occurrences"),
            ["-occurrences", "term"],
            "key",
        ).frame
    )
    with Scratch(terms.spark) as scratch:
        pairs = scratch.table(
            count_pairs(texts, terms, training.window, model.postings)
        )
        distinct_pairs, total_pairs = pairs.selectExpr("count(1)", "sum(count)").first()
        num_tiles = terms.rows / TILE_ROWS.of(terms.spark)
        num_tasks = distinct_pairs / TASK_ROWS.of(terms.spark)
        blocks = math.ceil(
            max(
                num_tiles / _MAX_SHARDS, math.sqrt(num_tasks / _MAX_SHARDS), _MIN_BLOCKS
            )
        )
        layout = _BlockLayout(
            terms.rows,
            blocks,
            shares=math.ceil(max(num_tiles / blocks, num_tasks / blocks**2, 1)),
        )
        grid_cls = _UnshardedGrid if layout.shares == 1 else _ShardedGrid
        grid = grid_cls(
            _init_weights(terms, pairs, training), pairs, layout, training, scratch
        )
        losses = []
        for epoch in range(training.epochs if distinct_pairs else 0):
            losses.append(
                sum(grid.train(epoch, diagonal) for diagonal in range(blocks))
                / total_pairs
            )
            log.info(
                "Epoch %d of %d: mean loss %.4f", epoch + 1, training.epochs, losses[-1]
            )
        weights = grid.weights() if distinct_pairs else checkpoint(grid.weights())

    vector_aggs = (
        expr(f"first(vector) FILTER (WHERE side = '{side}') AS {side}_vector")
        for side in ("word", "context")
    )
    embeddings = weights.groupBy("key").agg(*vector_aggs).join(terms.for_join(), "key")
    return WordVectors(
        embeddings.select("term", "occurrences", "word_vector", "context_vector"),
        losses,
    )


def count_pairs(
    texts: DataFrame, terms: Staged, window: int, postings: DataFrame | None = None
) -> DataFrame:
    """Return ``key, context, count`` co-occurrences within ``window`` positions, after dropping tokens not in ``terms``."""
    tokens = texts.selectExpr(
        "id", f"posexplode({text.terms('text')}) AS (place, term)"
    )
    vocab_tokens = lookup_join(
        tokens, terms.select("term", "key"), ["term"], counts=postings
    )
    leads_sql = ", ".join(
        f"lead(key, {offset}) OVER (PARTITION BY id ORDER BY place)"
        for offset in range(1, window + 1)
    )
    window_pairs = vocab_tokens.selectExpr(
        "key", f"array({leads_sql}) AS ahead"
    ).selectExpr("key", "explode(ahead) AS other")
    pair_key = expr("least(key, other) AS one"), expr("greatest(key, other) AS two")
    counts = window_pairs.where("other IS NOT NULL").groupBy(*pair_key).count()
    symmetric_counts = counts.selectExpr(
        "*", "explode(array_distinct(array(one, two))) AS key"
    )
    return symmetric_counts.selectExpr(
        "key", "one + two - key AS context", "if(one = two, 2, 1) * count AS count"
    )


def _init_weights(terms: Staged, pairs: DataFrame, training: SkipGram) -> DataFrame:
    """Initialise small random vectors whose first component biases every score to the optimal constant."""
    noise_weight = f"pow(occurrences, {_NOISE_POWER})"
    total_weight = terms.frame.selectExpr(f"coalesce(sum({noise_weight}), 1)").first()[
        0
    ]
    word_noise = f"{training.negatives}D * coalesce(pairs, 0)"
    context_noise = f"{noise_weight} / {total_weight}D"
    with_pair_counts = terms.frame.join(
        pairs.groupBy("key").agg(expr("sum(count) AS pairs")), "key", "left"
    )
    stacked = with_pair_counts.selectExpr(
        "*",
        f"stack(2, 'word', {word_noise}, 'context', {context_noise}) AS (side, noise)",
    )
    bias_sql = f"if(side = 'word', 1, -1) * sqrt(ln({training.negatives}))"
    component_sql = f"if(dim = 1, {bias_sql}, xxhash64(term, side, dim, {training.seed}) / pow(2, 63) / sqrt({training.width}))"
    vector_sql = (
        f"transform(sequence(1, {training.width}), dim -> {component_sql}) AS vector"
    )
    return stacked.selectExpr(
        "side", "key", "noise", "1D AS travelled", vector_sql, "0D AS loss"
    )


class _BlockLayout(NamedTuple):
    """Round-robin assignment of term keys to ``blocks``, and of each block's keys to its shards (``shares``)."""

    terms: int
    blocks: int
    shares: int


class _UnshardedGrid:
    """A training grid in which each cell fits in a single task."""

    def __init__(
        self,
        weights: DataFrame,
        pairs: DataFrame,
        layout: _BlockLayout,
        training: SkipGram,
        scratch: Scratch,
    ):
        self._weights = weights
        self._blocks = layout.blocks
        self._training = training
        with_diagonal = pairs.selectExpr(
            "*", f"pmod(context - key, {layout.blocks}) AS diagonal"
        )
        self._cells = scratch.table(
            with_diagonal.hint("rebalance", "diagonal"), partition_by="diagonal"
        )

    def train(self, epoch: int, diagonal: int) -> float:
        """Train the cells of one diagonal and return their loss before the update."""
        diagonal_pairs = self._cells.where(f"diagonal = {diagonal}").drop("diagonal")
        trained = _train_diagonal(
            self._weights, diagonal_pairs, self._blocks, diagonal, epoch, self._training
        )
        self._weights = trained.frame
        return trained.totals["loss"]

    def weights(self) -> DataFrame:
        return self._weights


class _ShardedGrid:
    """A training grid with several tasks per cell. Each block is checkpointed with one serialised shard per partition."""

    def __init__(
        self,
        weights: DataFrame,
        pairs: DataFrame,
        layout: _BlockLayout,
        training: SkipGram,
        scratch: Scratch,
    ):
        self._spark = pairs.sparkSession
        self._layout = layout
        self._training = training
        blocks = layout.blocks
        shard_sql = f"int(key DIV {blocks} % {layout.shares}) AS share"

        def serialise_pairs(
            group_key: tuple[pa.Scalar, pa.Scalar], rows: pa.Table
        ) -> pa.Table:
            sorted_pairs = rows.select(["key", "context", "count"]).sort_by(
                [("key", "ascending"), ("context", "ascending")]
            )
            return pa.table(
                {
                    "cell": [group_key[0]],
                    "share": [group_key[1]],
                    "rows": [serialise_table(sorted_pairs)],
                }
            )

        sharded_pairs = pairs.selectExpr(
            "*", f"key % {blocks} * {blocks} + context % {blocks} AS cell", shard_sql
        )
        cells = sharded_pairs.groupBy("cell", "share").applyInArrow(
            serialise_pairs, "cell bigint, share int, rows binary"
        )
        self._cells = scratch.table(cells, partition_by="cell")

        float_vector_sql = "CAST(vector AS array<float>) AS vector"
        initial_weights = checkpoint(
            weights.selectExpr(
                "side", "key", "noise", "travelled", float_vector_sql, shard_sql
            )
        )
        block_dfs = (
            initial_weights.where(f"key % {blocks} = {n}").repartitionById(
                layout.shares, "share"
            )
            for n in range(blocks)
        )
        self._blocks = run_concurrently(
            self._spark, *(partial(bundled, df.drop("share")) for df in block_dfs)
        )

    def train(self, epoch: int, diagonal: int) -> float:
        """Train each block against its counterpart on one diagonal and return the total loss before the update."""
        jobs = (
            partial(self._train_block, block, epoch, diagonal)
            for block in range(self._layout.blocks)
        )
        trained = run_concurrently(self._spark, *jobs)
        self._blocks = [block.frame for block in trained]
        return sum(block.totals["loss"] for block in trained)

    def weights(self) -> DataFrame:
        def deserialise_weights(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for payload in (payload for batch in batches for payload in batch["rows"]):
                yield from deserialise_table(payload.as_buffer()).select(
                    ["side", "key", "vector"]
                ).to_batches()

        shards = reduce(
            DataFrame.union, (block.select("rows") for block in self._blocks)
        )
        weights_df = shards.mapInArrow(
            deserialise_weights, "side string, key bigint, vector array<float>"
        )
        return weights_df.withColumn("vector", expr("CAST(vector AS array<double>)"))

    def _train_block(self, block: int, epoch: int, diagonal: int) -> Staged:
        # Counts are symmetric, so one cell covers a shard's word and context vectors, and paired blocks train each other.
        layout, training = self._layout, self._training
        other_block = (diagonal - block) % layout.blocks
        pairs = self._cells.where(
            f"cell = {block * layout.blocks + other_block}"
        ).selectExpr("rows", "share", "true")
        cell_inputs = (
            self._blocks[other_block]
            .selectExpr("rows AS given", "part AS share", "false AS is_pairs")
            .union(pairs)
        )
        joined = cross_join_partitions(
            cell_inputs.coalesce(1), self._blocks[block].select("rows", "part")
        )
        shard_inputs = joined.where("share = part OR NOT is_pairs").selectExpr(
            "given",
            "share",
            "is_pairs",
            "if(share = 0 AND NOT is_pairs, rows, NULL) AS own",
        )

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng([training.seed, epoch, diagonal, block])
            return _train_shard(
                batches,
                len(range(other_block, layout.terms, layout.blocks)),
                layout,
                training,
                rng,
            )

        trained = shard_inputs.mapInArrow(train, "rows binary, loss double").withColumn(
            "part", spark_partition_id()
        )
        unchanged = self._blocks[block].withColumn("loss", lit(0.0))
        return stage(
            trained if other_block < layout.terms else unchanged,
            loss="coalesce(sum(loss), 0)",
        )


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    other_block_size: int,
    layout: _BlockLayout,
    training: SkipGram,
    rng: np.random.Generator,
) -> Iterator[pa.RecordBatch]:
    """Train one shard against the other block, yielding its updated weights and its word-side loss before the update."""
    vectors = np.empty((2, other_block_size, training.width), np.float32)
    noise = np.empty((2, other_block_size))
    shard_weights, pairs = None, (np.empty(0, np.int64),) * 3
    for row in (row for batch in batches for row in batch.to_struct_array()):
        table = deserialise_table(row["given"].as_buffer())
        if row["is_pairs"].as_py():
            key, context, counts = (column.to_numpy() for column in table.columns)
            pairs = (
                key // (layout.blocks * layout.shares),
                context // layout.blocks,
                counts,
            )
        else:
            shard_slice = slice(row["share"].as_py(), None, layout.shares)
            vectors[:, shard_slice], noise[:, shard_slice], _ = _split_by_side(
                _sort_words_first(table)
            )
        if row["own"].is_valid:
            shard_weights = _sort_words_first(deserialise_table(row["own"].as_buffer()))
    if shard_weights is None:
        return
    state = [array.copy() for array in _split_by_side(shard_weights)]
    step_args = [
        (
            EmbeddingBlock(*(array[side] for array in state)),
            EmbeddingBlock(vectors[1 - side], noise[1 - side], None),
        )
        for side in (0, 1)
    ]
    losses = [
        apply_adagrad_step(*args, pairs, training.learning_rate, rng)
        for args in step_args * training.steps
    ]
    updated_columns = {
        "travelled": state[2].ravel(),
        "vector": to_list_array(state[0].reshape(len(shard_weights), -1)),
    }
    weights = pa.table(
        {
            **{name: shard_weights[name] for name in ("side", "key", "noise")},
            **updated_columns,
        }
    )
    yield pa.record_batch({"rows": [serialise_table(weights)], "loss": losses[:1]})


def _sort_words_first(weights: pa.Table) -> pa.Table:
    return weights.sort_by([("side", "descending"), ("key", "ascending")])


def _split_by_side(weights: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vectors, noise weights and AdaGrad accumulators, each indexed by side (word, then context)."""
    noise, accumulators = (
        weights[name].to_numpy().reshape(2, -1) for name in ("noise", "travelled")
    )
    return (
        flatten_list_array(weights["vector"])[0].reshape(*noise.shape, -1),
        noise,
        accumulators,
    )


def _train_diagonal(
    weights: DataFrame,
    pairs: DataFrame,
    blocks: int,
    diagonal: int,
    epoch: int,
    training: SkipGram,
) -> Staged:
    """Train each word block with the context block at offset ``diagonal``."""

    def train(group_key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        rng = np.random.default_rng(
            [training.seed, epoch, diagonal, group_key[0].as_py()]
        )
        return _train_cell(rows, blocks, training, rng)

    cell_sql = f"int(pmod(key - if(side = 'context', {diagonal}, 0), {blocks})) AS cell"
    partitioned = (
        weights.unionByName(pairs, allowMissingColumns=True)
        .selectExpr("*", cell_sql)
        .repartitionById(blocks, "cell")
    )
    return stage(
        partitioned.groupBy("cell").applyInArrow(train, _WEIGHTS_SCHEMA),
        loss="sum(loss)",
    )


def _train_cell(
    rows: pa.Table, blocks: int, training: SkipGram, rng: np.random.Generator
) -> pa.Table:
    """Train one cell and return its updated weights, with the pre-update loss split evenly across the rows."""
    weights = _sort_words_first(rows.filter(rows["side"].is_valid()))
    state = (
        DenseRows.of(weights).values,
        weights["noise"].to_numpy(),
        weights["travelled"].to_numpy().copy(),
    )
    num_words = pc.sum(pc.equal(weights["side"], "word")).as_py()
    words, contexts = (
        EmbeddingBlock(*(array[side_slice] for array in state))
        for side_slice in (slice(num_words), slice(num_words, None))
    )

    pair_counts = rows.select(["key", "context", "count"]).drop_null()
    word, context, counts = (column.to_numpy() for column in pair_counts.columns)
    word = word // blocks
    context = context // blocks
    losses = []
    by_word = np.argsort(word << 32 | context)
    by_context = np.argsort(context << 32 | word)
    step_args = [
        (words, contexts, (word[by_word], context[by_word], counts[by_word])),
        (contexts, words, (context[by_context], word[by_context], counts[by_context])),
    ]
    if 0 < num_words < len(weights):
        losses = [
            apply_adagrad_step(*args, training.learning_rate, rng)
            for args in step_args * training.steps
        ]
    row_losses = np.full(len(weights), sum(losses[:1]) / len(weights))
    updated_columns = {
        "travelled": state[2],
        "vector": to_list_array(state[0]),
        "loss": row_losses,
    }
    return pa.table(
        {
            **{name: weights[name] for name in ("side", "key", "noise")},
            **updated_columns,
        }
    )
