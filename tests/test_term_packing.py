"""When the vocabulary is too large to broadcast, only occurrences of rare terms are shuffled for the lookup join."""

from itemlens.operators import term_vectors
from itemlens.operators.joins import lookup_join
from itemlens.operators.term_vectors import TermVectors
from itemlens.settings import BROADCAST_BYTES
from tests.support import frame, to_sorted_rows


def test_common_terms_are_looked_up_without_shuffle(spark, monkeypatch):
    def collect_search_vectors(session):
        return to_sorted_rows(
            TermVectors.fit(
                frame(session, enumerate(texts), "id bigint, text string")
            ).for_search()
        )

    def lookup_join_spy(occurrences_df, *args, **kwargs):
        shuffled_row_counts.append(occurrences_df.count())
        return lookup_join(occurrences_df, *args, **kwargs)

    common_phrases = ["espada fogo fogo aço", "escudo gelo madeira"]
    texts = [
        *(
            f"{common_phrases[item_id % 2]} runa{item_id // 2}"
            for item_id in range(120)
        ),
        "",
        None,
        "espada",
        "sozinho",
    ]
    expected = collect_search_vectors(spark)
    shuffled_row_counts = []
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "1024")
    monkeypatch.setattr(term_vectors, "lookup_join", lookup_join_spy)
    assert collect_search_vectors(session) == expected and len(expected) == len(texts)
    assert shuffled_row_counts == [123]
