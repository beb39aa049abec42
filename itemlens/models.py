"""Language models that run inside tasks. The pretrained ones need optional packages on the executors."""

import importlib
from collections.abc import Callable
from types import ModuleType

from itemlens.errors import SetupError
from itemlens.kernels.words import SentenceModel
from itemlens.operators.encoders import ModelEncoder
from itemlens.operators.tagging import Tagger

# Public pretrained models that suit Portuguese catalogues.
MULTILINGUAL_SENTENCE_MODEL = (
    "sentence-transformers/paraphrase-multilingual-MiniLM-L12-v2"
)
PORTUGUESE_TAGGER = "pt_core_news_sm"


def _import_optional(package: str) -> ModuleType:
    try:
        return importlib.import_module(package)
    except ImportError as error:
        raise SetupError(
            f"This model needs the package {package}, here and on every executor."
        ) from error


def sentence_transformer(name: str = MULTILINGUAL_SENTENCE_MODEL) -> ModelEncoder:
    """An encoder for a sentence-transformers model, given by name or by a folder that executors can read."""
    _import_optional("sentence_transformers")

    def load() -> SentenceModel:
        model = _import_optional("sentence_transformers").SentenceTransformer(name)
        return lambda sentences: model.encode(
            sentences, batch_size=len(sentences), show_progress_bar=False
        )

    return ModelEncoder(load, name)


def spacy_tagger(name: str = PORTUGUESE_TAGGER) -> Callable[[], Tagger]:
    """A loader of a spaCy model, for ``lemmas_from_model``."""
    _import_optional("spacy")

    def load() -> Tagger:
        language = _import_optional("spacy").load(name, exclude=["parser", "ner"])
        return lambda texts: (
            [(word.text, word.lemma_) for word in tagged]
            for tagged in language.pipe(texts)
        )

    return load
