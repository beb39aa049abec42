"""A persistent inverted index of TF-IDF weights, so free-text search reads posting lists instead of the corpus.

The postings are sorted and range-partitioned by term and id. A scan for a few terms therefore skips all other row
groups, and the posting list of a very common term is still split across many files. The manifest is written last
and pins the version of every table, so an interrupted run leaves the index unchanged.

Incremental updates need no change log. The index stores a digest of each document's terms, detects changed
documents with a Merkle tree, and writes only their postings.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from itemlens.errors import InvalidInputError
from itemlens.operators.content_tree import ContentTree, has_distinct_ids, build_leaves
from itemlens.operators.joins import prefilter_by_keys, filter_by_bitmap
from itemlens.operators.ordering import sort_for_write
from itemlens.operators.term_vectors import TermVectors, count_terms
from itemlens.sources.formats import JSON
from itemlens.sources.tables import KeyedTable, Outputs, Table
from itemlens.staging import Staged, checkpoint, run_concurrently, stage

# The schema and upsert key of each table.
_TABLE_SPECS = {
    "postings": ("term string, id bigint, weight double", "id"),
    "terms": ("term string, df bigint, idf double, peak double", "term"),
    "digests": ("id bigint, text_digest string", "id"),
}

# Maximum number of terms to inline in an IN filter, which enables row group skipping. Larger sets use a join.
_MOST_SPELT_OUT = 1_000


class TermIndex:
    """The latest index built or updated in a folder. Raises ``MissingInputError`` if there is none.

    ``postings`` has each document's L2-normalized ``weight`` per ``term``. In ``terms``, ``df`` and ``peak`` are upper
    bounds on a posting list's length and weights. Both are exact after a build, and updates only increase them.
    """

    def __init__(self, folder: Outputs):
        self.folder = folder
        self._versions = _manifest(folder).read().first().asDict()
        table_dfs = (
            _open_table(folder, name).read(self._versions[name])
            for name in _TABLE_SPECS
        )
        self.postings, self.terms, self._digests = table_dfs

    @staticmethod
    def exists(folder: Outputs) -> bool:
        """Return whether the folder contains a committed index."""
        return _manifest(folder).exists()

    @classmethod
    def build(cls, model: TermVectors, folder: Outputs) -> TermIndex:
        """Index the in-vocabulary terms of every document, superseding any earlier index in the folder."""
        postings, _ = run_concurrently(
            folder.spark,
            lambda: _stage_postings(model),
            lambda: _require_unique_ids(model.corpus),
        )
        terms = _update_term_stats(
            model.vocabulary.frame.selectExpr("term", "0L AS df", "idf", "0D AS peak"),
            postings,
        )
        return _publish(
            folder,
            lambda: _open_table(folder, "postings").replace(
                sort_for_write(postings, ["term", "id"])
            ),
            lambda: _open_table(folder, "terms").replace(
                sort_for_write(stage(terms), ["term"])
            ),
            lambda: _open_table(folder, "digests").replace(_digests(model.corpus)),
        )

    def revised(self, texts: DataFrame) -> TermIndex:
        """Sync the stored index to ``texts``, a full ``id, text`` snapshot, using the existing vocabulary.

        Only documents whose terms changed are written, and the others keep their scores. Out-of-vocabulary
        terms are not searchable until the next ``build``.
        """
        if _get_latest_versions(self.folder) != self._versions:
            # An interrupted run left unpublished writes that further upserts would expose, so rebuild all tables.
            corpus = stage(count_terms(texts))
            return self.build(
                TermVectors(corpus.frame, stage(self.terms), corpus.rows), self.folder
            )
        stored_tree, incoming_tree, _ = run_concurrently(
            self.folder.spark,
            lambda: ContentTree.build(self._digests),
            lambda: ContentTree.build(checkpoint(_digests(count_terms(texts)))),
            lambda: _require_unique_ids(texts),
        )
        if stored_tree.root == incoming_tree.root:
            return self
        changed_ids = stage(stored_tree.changes(incoming_tree).select("id"))
        corpus = stage(
            count_terms(
                filter_by_bitmap(texts, changed_ids, ["id"]).join(
                    changed_ids.for_join(), "id"
                )
            )
        )
        known_terms = stage(
            self.restricted(
                stage(corpus.frame.selectExpr("explode(terms.term) AS term").distinct())
            )[1]
        )
        postings = _stage_postings(TermVectors(corpus.frame, known_terms, corpus.rows))
        return _publish(
            self.folder,
            lambda: _open_table(self.folder, "postings").upsert(
                sort_for_write(postings, ["term", "id"]), changed_ids.frame
            ),
            lambda: _open_table(self.folder, "terms").upsert(
                _update_term_stats(known_terms.frame, postings)
            ),
            lambda: _open_table(self.folder, "digests").upsert(
                _digests(corpus.frame), changed_ids.frame
            ),
        )

    def restricted(self, terms: Staged) -> tuple[DataFrame, DataFrame]:
        """Return the ``postings`` and ``terms`` tables, prefiltered to the given distinct terms where that is cheap."""
        if terms.rows > _MOST_SPELT_OUT:
            return prefilter_by_keys(self.postings, terms, ["term"]), prefilter_by_keys(
                self.terms, terms, ["term"]
            )
        term_filter = col("term").isin([row.term for row in terms.frame.collect()])
        return self.postings.where(term_filter), self.terms.where(term_filter)


def _require_unique_ids(rows: DataFrame) -> None:
    if not has_distinct_ids(rows):
        raise InvalidInputError(
            "Every text of a term index needs an id of its own, but some are null or repeated."
        )


def _stage_postings(model: TermVectors) -> Staged:
    return stage(model.weights().select("term", "id", "weight"))


def _digests(corpus: DataFrame) -> DataFrame:
    """Build Merkle tree leaves that are insensitive to a document's case, word order and punctuation."""
    return build_leaves(corpus.selectExpr("id", "to_json(sort_array(terms)) AS text"))


def _update_term_stats(terms: DataFrame, postings: Staged) -> DataFrame:
    """Return ``terms`` with ``df`` and ``peak`` increased to account for additional postings."""
    combined = terms.unionByName(
        postings.frame.selectExpr("term", "1L AS df", "weight AS peak"),
        allowMissingColumns=True,
    )
    return combined.groupBy("term").agg(
        expr("sum(df) AS df"), expr("max(idf) AS idf"), expr("max(peak) AS peak")
    )


def _publish(folder: Outputs, *writes: Callable[[], Table]) -> TermIndex:
    run_concurrently(folder.spark, *writes)
    version_exprs = (
        f"{number}L AS {name}" for name, number in _get_latest_versions(folder).items()
    )
    _manifest(folder).replace(
        folder.spark.range(1, numPartitions=1).selectExpr(*version_exprs)
    )
    return TermIndex(folder)


def _get_latest_versions(folder: Outputs) -> dict[str, int]:
    return {
        name: _open_table(folder, name).versions()[-1].number for name in _TABLE_SPECS
    }


def _open_table(folder: Outputs, name: str) -> KeyedTable:
    return folder.keyed_table(name, *_TABLE_SPECS[name])


def _manifest(folder: Outputs) -> Table:
    return folder.table(
        "manifest", ", ".join(f"{name} bigint" for name in _TABLE_SPECS), JSON
    )
