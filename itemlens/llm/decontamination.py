"""Detect benchmark contamination in documents using only Spark SQL functions.

A window of the same length as an item slides over each document, one word at a time. Windows and items
get SimHash fingerprints of their shingles, and multi-index hashing (Norouzi, Punjani and Fleet, 2012)
finds all fingerprint pairs within a Hamming radius. These candidates are verified with the exact
weighted Jaccard similarity of their shingles, where each shingle is weighted by its frequency.

Most windows contain too few benchmark shingles to reach the threshold with any item. A single-pass
prefilter prunes them before fingerprinting; it never changes the result. The remaining windows are extracted
as overlapping *chunks* of bounded length, within which the SimHash bit counts are updated incrementally.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, regexp_extract_all, size, upper

from itemlens.errors import InvalidInputError
from itemlens.functions.sql import let, once
from itemlens.llm.rows import (
    ROW_KEY,
    join_lookup,
    column,
    packed,
    row_key,
    text_or_empty,
    anti_join,
)
from itemlens.operators.joins import filter_by_bitmap
from itemlens.staging import Staged, run_concurrently, stage

# Unicode blocks for Thai, Lao, Burmese, Khmer, kana and Han, which do not separate words with spaces.
_UNSPACED_SCRIPTS = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
_WORD = (
    rf"[A-Z[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]]++|[\p{{L}}\p{{N}}]\p{{M}}*+"
)

# Number of windows per chunk. Throughout this module, ``length`` is the word count of an item and its windows.
_CHUNK_SIZE_SQL = "greatest(length, 256)"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows against benchmark items.

    Every window within Hamming distance ``radius`` of an item is verified. An exact copy has distance 0, and a
    window with a similarity of 0.8 has about 10 +/- 3. ``blocks`` and ``screen`` affect only the query plan.
    Items shorter than ``min_item_words`` are skipped; ``find_ignored_items`` lists them.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    blocks: int = 6
    screen: bool = True
    min_item_words: int = 1

    def __post_init__(self):
        counts = self.shingle_words, self.min_item_words, self.radius + 1
        if min(counts) < 1 or not 0 < self.threshold <= 1 or not 2 <= self.blocks <= 64:
            raise InvalidInputError(f"Out of range: {self}")

    @property
    def block_bits(self) -> list[range]:
        """The bit positions of each fingerprint block."""
        return [
            range(*bounds)
            for bounds in pairwise(
                64 * i // self.blocks for i in range(self.blocks + 1)
            )
        ]

    @property
    def block_radius(self) -> int:
        """The per-block Hamming radius. Fingerprints within ``radius`` are this close in at least one block."""
        return self.radius // self.blocks


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, matches`` for every row, regardless of its id, against a benchmark of ``item_id, text``.

    ``matches`` holds ``item_id, similarity, first_word`` for the best window of each matched item, sorted by
    item. Ties go to the earliest window. Words are runs of letters, marks and digits, compared case-insensitively.
    In scripts without spaces, each character is a word. An item shorter than a shingle is a single shingle, so
    it matches wherever its words appear consecutively. A document shorter than an item is a single window.

    Null texts and texts without words match nothing, and duplicate items count once. Very long texts are searched
    in full, chunk by chunk. Empty ``docs`` produces no rows, and an empty benchmark produces no matches. Other
    columns are ignored, regardless of their names.
    """
    keyed_docs = docs.select(column(id_col).alias("doc_id"), *row_key(id_col, text_col))
    joined = join_lookup(
        keyed_docs, _matches(docs, benchmark, matching, id_col, text_col), ROW_KEY
    )
    return joined.selectExpr("doc_id", "coalesce(matches, array()) AS matches")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns regardless of their names."""
    contaminated = _matches(docs, benchmark, matching, id_col, text_col)
    return anti_join(
        packed(docs, *row_key(id_col, text_col)), contaminated, ROW_KEY
    ).select("row.*")


def find_ignored_items(
    benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the benchmark rows that are skipped for having fewer than ``min_item_words`` words."""
    return benchmark.where(size(_tokenize("text")) < matching.min_item_words)


def sliding_simhash(hashes: str, window_size: str = "size(hashes)") -> str:
    """Build SQL for the SimHash (strict bitwise majority) of each sliding window over an array of 64-bit hashes.

    Each sum packs up to eight bit counters, each in a lane wide enough for the window. Every lane is biased
    so that it carries into its second-highest bit if and only if the count is a majority. When the window
    advances, the incoming hash is added to the sums and the outgoing hash is subtracted.
    """
    lane_widths = (8, 16, 32)
    layouts = ", ".join(
        f"named_struct('width', {width}, 'ones', {_bit_mask(range(0, 64, width))}L)"
        for width in lane_widths
    )
    lanes = f"filter(array({layouts}), each -> span < shiftleft(1L, each.width - 1))[0]"
    bias = "(shiftleft(1L, lanes.width - 2) - 1 - span DIV 2) * lanes.ones"

    def extract_bits(hash_sql: str) -> str:
        return f"(shiftright({hash_sql}, bit) & lanes.ones)"

    def build_state(sums: str, prev_fingerprints: str) -> str:
        majority_bits = "transform(sums, (sum, bit) -> shiftleft(shiftright(sum, lanes.width - 2) & lanes.ones, bit))"
        fingerprints = f"array_append({prev_fingerprints}, aggregate({majority_bits}, 0L, (bits, more) -> bits | more))"
        return let("sums", sums, f"named_struct('sums', sums, 'found', {fingerprints})")

    initial_sum = f"aggregate(slice(hashes, 1, span), {bias}, (sum, hash) -> sum + {extract_bits('hash')})"
    initial_state = build_state(
        f"transform(sequence(0, lanes.width - 1), bit -> {initial_sum})",
        "CAST(array() AS array<bigint>)",
    )
    next_sums = f"transform(last.sums, (sum, bit) -> sum - {extract_bits('hashes[i]')} + {extract_bits('hashes[i + span]')})"
    offsets = "transform(slice(hashes, span + 1, size(hashes)), (_, i) -> i)"
    all_fingerprints = f"aggregate({offsets}, {initial_state}, (last, i) -> {build_state(next_sums, 'last.found')}).found"
    return let(
        "hashes",
        hashes,
        let("span", window_size, let("lanes", lanes, all_fingerprints)),
    )


def join_within_radius(
    probes: DataFrame, indexed: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Join each probe to every indexed fingerprint (``item_print``) of equal ``length`` within the Hamming radius.

    Both DataFrames have ``length, fingerprint``. The indexed side is expanded to every variant of each block
    within ``block_radius`` bit flips, so a probe only looks up its own blocks. Each pair is returned once.
    """
    masks = [f"{_bit_mask(bits)}L" for bits in matching.block_bits]
    flip_masks = [
        [
            _bit_mask(flipped)
            for count in range(matching.block_radius + 1)
            for flipped in combinations(bits, count)
        ]
        for bits in matching.block_bits
    ]
    block_mask = f"array({', '.join(masks)})[block]"
    index = (
        indexed.selectExpr("length", "fingerprint AS item_print")
        .distinct()
        .selectExpr(
            "*",
            f"posexplode(from_json('{flip_masks}', 'array<array<bigint>>')) AS (block, changes)",
        )
        .selectExpr("length", "item_print", "block", "explode(changes) AS change")
        .selectExpr(
            "length",
            "item_print",
            "block",
            f"(item_print ^ change) & {block_mask} AS bits",
        )
    )
    block_values = ", ".join(f"fingerprint & {mask}" for mask in masks)
    probe_blocks = probes.selectExpr(
        "*", f"posexplode(array({block_values})) AS (block, bits)"
    )
    candidates = join_lookup(
        probe_blocks, stage(index), ["length", "block", "bits"], "inner"
    )
    # Deduplicate pairs that match on several blocks by keeping only the first matching block.
    block_matches = ", ".join(
        f"bit_count((fingerprint ^ item_print) & {mask}) <= {matching.block_radius}"
        for mask in masks
    )
    within_radius = candidates.where(
        f"bit_count(fingerprint ^ item_print) <= {matching.radius}"
    )
    return within_radius.where(
        f"array_position(array({block_matches}), true) = block + 1"
    ).drop("block", "bits")


def _matches(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig,
    id_col: str,
    text_col: str,
) -> Staged:
    """Return the row key and ``matches`` of each contaminated document."""
    tokenized = (
        benchmark.select("item_id", _tokenize("text"))
        .distinct()
        .withColumn("length", size("words"))
    )
    tokenized = tokenized.where(f"length >= {matching.min_item_words}")
    item_windows = _explode_windows(
        tokenized.withColumn("first_word", lit(0)), matching
    ).drop("first_word")
    texts = docs.select(
        *row_key(id_col, text_col), text_or_empty(text_col).alias("text")
    )
    items, chunks = run_concurrently(
        docs.sparkSession,
        lambda: stage(
            item_windows.withColumn("shingles", expr(_number_repeats("shingles")))
        ),
        lambda: (_build_candidate_chunks if matching.screen else _build_all_chunks)(
            texts, tokenized, matching
        ),
    )

    candidates = join_within_radius(
        _explode_windows(chunks, matching), items.frame, matching
    )
    lookup = items.select(
        "item_id", "length", "fingerprint AS item_print", "shingles AS item_shingles"
    )
    intersection_size = (
        f"size(array_intersect({_number_repeats('shingles')}, item_shingles))"
    )
    similarity = let(
        "shared",
        intersection_size,
        "shared / (size(shingles) + size(item_shingles) - shared)",
    )
    verified = (
        join_lookup(candidates, lookup, ["length", "item_print"], "inner")
        .selectExpr(*ROW_KEY, "item_id", "first_word", once(similarity=similarity))
        .where(f"similarity >= {matching.threshold}D")
    )
    best_matches = verified.groupBy(*ROW_KEY, "item_id").agg(
        expr("min(struct(-similarity AS loss, first_word)) AS best")
    )
    match_struct = "struct(item_id, -best.loss AS similarity, best.first_word)"
    return stage(
        best_matches.groupBy(*ROW_KEY).agg(
            expr(f"sort_array(collect_list({match_struct})) AS matches")
        )
    )


def _build_all_chunks(
    texts: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Return the row key and ``length, first_word, words`` of chunks covering every window of every item length."""
    lengths = items.selectExpr("collect_set(length)").first()[0]
    texts_by_length = texts.select(
        *ROW_KEY,
        _tokenize("text"),
        explode(lit(lengths).cast("array<int>")).alias("length"),
    )
    starts = f"transform(sequence(0, size(words), {_CHUNK_SIZE_SQL}), first -> array(first, first + {_CHUNK_SIZE_SQL} - 1)) AS starts"
    return _extract_chunks(
        texts_by_length.where("size(words) > 0").selectExpr("*", starts)
    )


def _build_candidate_chunks(
    texts: DataFrame, items: DataFrame, matching: MatchConfig
) -> DataFrame:
    """Like ``_build_all_chunks``, but trim each chunk to the span from its first to its last candidate window.

    To match an item of n shingles, a window needs ``threshold * n`` shingles that occur in items of that length.
    """
    width = f"least(length, {matching.shingle_words})"
    item_shingles = _explode_shingle_hashes(
        items.select("words", "length"), [matching.shingle_words]
    )
    lookup = stage(
        item_shingles.select("shingle", "length").distinct(),
        widths=f"sort_array(collect_set({width}))",
    )
    doc_shingles = _explode_shingle_hashes(
        texts.select(*ROW_KEY, _tokenize("text")), lookup.totals["widths"] or [1]
    )
    hits = join_lookup(
        filter_by_bitmap(doc_shingles, lookup, ["shingle"]),
        lookup,
        ["shingle"],
        "inner",
    )

    chunk_ids = f"explode(sequence(greatest(place - length + 1, 0) DIV {_CHUNK_SIZE_SQL}, place DIV {_CHUNK_SIZE_SQL})) AS piece"
    by_chunk = hits.selectExpr("*", chunk_ids).groupBy(*ROW_KEY, "length", "piece")
    hit_positions = by_chunk.agg(expr("sort_array(collect_set(place)) AS places"))
    # A window whose first hit is hit i must start at or before it, but late enough to include the last required hit.
    num_shingles = f"(length - {width} + 1)"
    last_required_hit = (
        f"get(places, i + int(ceil({num_shingles} * {matching.threshold}D - 1e-9)) - 1)"
    )
    ranges = f"transform(places, (place, i) -> named_struct('first', {last_required_hit} - {num_shingles} + 1, 'last', place))"
    start_ranges = hit_positions.selectExpr(
        "* EXCEPT (places)",
        once(ranges=f"filter({ranges}, own -> own.first <= own.last)"),
    )
    first_start = f"int(greatest(array_min(ranges.first), piece * {_CHUNK_SIZE_SQL}))"
    last_start = (
        f"int(least(array_max(ranges.last), (piece + 1) * {_CHUNK_SIZE_SQL} - 1))"
    )
    by_text = start_ranges.where(
        f"size(ranges) > 0 AND {first_start} <= {last_start}"
    ).groupBy(*ROW_KEY, "length")
    candidates = stage(
        by_text.agg(expr(f"collect_list(array({first_start}, {last_start})) AS starts"))
    )
    return _extract_chunks(
        join_lookup(texts, candidates, ROW_KEY, "inner").select("*", _tokenize("text"))
    )


def _extract_chunks(df: DataFrame) -> DataFrame:
    """Extract one chunk per range in ``starts``. A window that would overrun the text is aligned to its end.

    Duplicate chunks within a text are dropped, keeping the first. That shuffle also spreads long texts across tasks.
    """
    first_start, last_start = (
        f"least(range[{bound}], greatest(size(words) - length, 0))" for bound in (0, 1)
    )
    words = f"transform(sequence({first_start}, least({last_start} + length, size(words)) - 1), i -> words[i])"
    chunk_struct = (
        f"named_struct('first_word', {first_start}, 'piece', array_join({words}, ' '))"
    )
    chunks = df.selectExpr(
        *ROW_KEY, "length", f"inline(transform(starts, range -> {chunk_struct}))"
    )
    deduplicated = chunks.groupBy(*ROW_KEY, "length", "piece").agg(
        F.min("first_word").alias("first_word")
    )
    return deduplicated.selectExpr("* EXCEPT (piece)", "split(piece, ' ') AS words")


def _tokenize(text_col: str) -> Column:
    # Normalize to uppercase, because lowercasing does not map the German sharp s and "SS" to the same letters.
    return regexp_extract_all(upper(text_or_empty(text_col)), lit(_WORD), 0).alias(
        "words"
    )


def _explode_shingle_hashes(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per shingle of each width, with its position (``place``) and hash (``shingle``)."""
    with_positions = df.selectExpr(
        "*", f"explode(sequence(0, greatest(size(words) - {min(widths)}, 0))) AS place"
    )
    hashes = [
        f"xxhash64({', '.join(f'get(words, place + {offset})' for offset in range(width))})"
        for width in widths
    ]
    shingle = hashes[0] if len(hashes) == 1 else f"explode(array({', '.join(hashes)}))"
    return with_positions.selectExpr("* EXCEPT (words)", f"{shingle} AS shingle")


def _explode_windows(chunks: DataFrame, matching: MatchConfig) -> DataFrame:
    """Explode ``words`` into one row per window, with its ``first_word, shingles`` and SimHash ``fingerprint``."""
    width = f"least(length, {matching.shingle_words})"
    shingle_starts = f"sequence(1, greatest(size(words) - {width} + 1, 1))"
    shingles = once(
        shingles=f"transform({shingle_starts}, i -> array_join(slice(words, i, {width}), ' '))"
    )
    num_shingles = f"least(length - {width} + 1, size(shingles))"
    fingerprints = sliding_simhash(
        "transform(shingles, shingle -> xxhash64(shingle))", num_shingles
    )
    shingled = chunks.selectExpr("* EXCEPT (words)", shingles)
    return shingled.selectExpr(
        "*", f"posexplode({fingerprints}) AS (shift, fingerprint)"
    ).selectExpr(
        "* EXCEPT (first_word, shingles, shift)",
        "first_word + shift AS first_word",
        f"slice(shingles, shift + 1, {num_shingles}) AS shingles",
    )


def _number_repeats(shingles: str) -> str:
    """Build SQL that suffixes duplicate shingles with a counter, giving set operations multiset semantics."""
    suffixed = "concat(shingle, '#', i - array_position(sorted, shingle))"
    numbered = f"transform(sorted, (shingle, i) -> if(shingle = get(sorted, i - 1), {suffixed}, shingle))"
    return let("sorted", f"sort_array({shingles})", numbered)


def _bit_mask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)
