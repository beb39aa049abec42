"""Size settings, mostly controlling partitioning and join strategy. Each can be overridden in the Spark config."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from itemlens.conventions import VECTOR_DIM


@dataclass(frozen=True)
class IntSetting:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of an intermediate result to broadcast; larger results use a shuffle join.
BROADCAST_BYTES = IntSetting("spark.itemlens.broadcastBytes", 32 << 20)

# Maximum rows in a word list that tasks hold in memory; larger lists use a shuffle join.
DICTIONARY_ROWS = IntSetting("spark.itemlens.dictionaryRows", 200_000)

# Target rows per task: the size of a range partition or of one split of a skewed key.
TASK_ROWS = IntSetting("spark.itemlens.taskRows", 1_000_000)

# Maximum number of vectors on either side of a similarity matrix tile.
TILE_ROWS = IntSetting("spark.itemlens.tileRows", 32_768)

# Maximum number of terms in a wide-format term matrix; wider matrices are rejected and must use long format.
WIDE_COLUMNS = IntSetting("spark.itemlens.wideColumns", 2_000)

# Dimension of the stored sentence vectors and lexicon word vectors.
STORED_VECTOR_WIDTH = IntSetting("spark.itemlens.vectorWidth", VECTOR_DIM)

# Number of parts a stored table accumulates in one tier before they are compacted.
COMPACT_AFTER = IntSetting("spark.itemlens.compactAfter", 32)
