"""A small synthetic catalogue of edge cases, in which a third of the items are duplicates of one item."""

import numpy as np

from tests.support import Dataset, timestamp_for_day, pad_vector

ITEM_COUNT = 180


def build(folder: str) -> Dataset:
    dataset = Dataset(folder)
    rng = np.random.default_rng(0)
    words = [f"palavra{i}" for i in range(150)]
    word_vectors = rng.normal(size=(len(words), 64)) * np.geomspace(2, 0.5, 64)

    topics = rng.integers(len(words), size=(20, 8))
    word_ids = [
        [*topics[item % 20], *rng.integers(len(words), size=2)]
        for item in range(ITEM_COUNT)
    ]
    word_ids[::3] = [word_ids[0]] * (ITEM_COUNT // 3)
    texts = ["ficha " + " ".join(words[index] for index in row) for row in word_ids]
    texts[1], texts[2], texts[4], texts[5] = (
        None,
        " ",
        "ÚNICA",
        " ".join(rng.choice(words, 3_000)),
    )
    classes = [None, "", "Mago", " Mago ", "mago", "Druida", "Druida"]
    levels = [None, "?", "8", " 35 ", "35,5", "60.5"]
    attributes = [
        (
            f"page{min(item % 9, 6)}",
            None if item % 11 == 0 else f"Item {item % 50}",
            classes[item % 7],
            level,
            text,
        )
        for item, (text, level) in enumerate(zip(texts, rng.choice(levels, ITEM_COUNT)))
    ]

    embeddings = [
        (total / np.linalg.norm(total)).tolist()
        for total in (word_vectors[row].sum(0) for row in word_ids)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0],
        pad_vector(float("nan")),
        pad_vector(float("inf")),
        [None, *pad_vector()[1:]],
    ]
    embeddings[7:34:3] = [
        *invalid_vectors,
        pad_vector(),
        pad_vector(),
        [3 * x for x in embeddings[8]],
    ]

    # IDs are non-contiguous and start below zero. The last item has no vector, and one vector has no matching item.
    ids = [7 * item - 20 for item in range(ITEM_COUNT)]
    dataset.add(
        "prepared_items",
        [(item_id, *values) for item_id, values in zip(ids, attributes)],
    )
    dataset.add("item_vectors", zip([*ids[:-1], 10**12], embeddings))
    dataset.add(
        "lexicon",
        [
            (word, False, word, vector)
            for word, vector in zip(words, word_vectors.tolist())
        ],
    )

    updates = [
        (
            n,
            ids[n % 25],
            timestamp_for_day(-n % 4),
            n % 6 == 0,
            *attributes[n],
            embeddings[n],
        )
        for n in range(60)
    ]
    dataset.add("item_updates", updates + updates[:5])
    queries = [
        None,
        "",
        "desconhecida",
        *(" ".join(rng.choice(words, 3)) for _ in range(37)),
        *[words[0]] * 20,
    ]
    requests = [
        (n, timestamp_for_day(0), "query", query, None, (None, 0, 20)[n % 3], None)
        for n, query in enumerate(queries)
    ]
    dataset.add("user_requests", requests + requests[:5])
    return dataset
