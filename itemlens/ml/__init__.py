"""Spark ML stages for term vectorization, clustering and 2D projection.

The stages use ``VectorUDT`` columns, so they compose with any other ``Pipeline`` stage. Fitted models store their
state in a DataFrame rather than in arrays, so the vocabulary does not have to fit on a single machine.
"""

from itemlens.ml.persistence import load_model, save_model
from itemlens.ml.stages import (
    Clusterer,
    ClusterModel,
    PlaneModel,
    PlaneProjector,
    TermModel,
    TermVectorizer,
)

__all__ = [
    "ClusterModel",
    "Clusterer",
    "PlaneModel",
    "PlaneProjector",
    "TermModel",
    "TermVectorizer",
    "load_model",
    "save_model",
]
