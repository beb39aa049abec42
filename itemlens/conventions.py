"""Constants and defaults shared by all stages."""

from itemlens.errors import InvalidInputError

# Dimension of stored sentence vectors and lexicon word vectors, unless overridden in the session config.
VECTOR_DIM = 64

# Lineage columns, which record an item's source rather than its attributes.
PROVENANCE_COLUMNS = ("tabela_origem", "url_origem")

# Supported text vectorisation methods.
REPRESENTATIONS = ("bow", "tfidf", "dense")

# Minimum cosine similarity for two items to count as highly similar, per representation.
SIMILARITY_THRESHOLDS = {"bow": 0.9, "tfidf": 0.8, "dense": 0.9}

# Request defaults: number of results, number of substitutes and maximum level difference.
TOP_K = 5
NUM_SUBSTITUTES = 10
LEVEL_TOLERANCE = 20

SEED = 42


def validate_method(name: str) -> str:
    """Return the lowercase representation name, or raise ``InvalidInputError`` if it is unsupported."""
    if name.lower() not in REPRESENTATIONS:
        raise InvalidInputError(
            f"Unknown method {name!r}; choose one of {', '.join(REPRESENTATIONS)}."
        )
    return name.lower()
