"""Brute-force, single-machine reference implementations for job results that cannot be expressed in SQL."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import count

import numpy as np

BASE_URL = "https://catalogo.example"
NULL_MARKERS = {"NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"}

# Noun and verb suffixes from the published Portuguese Snowball stemmer, grouped by paradigm.
NOUN_SUFFIXES = """eza ezas  ico ica icos icas  ismo ismos  ável ível  ista istas  oso osa osos osas  amento amentos
    imento imentos  ador adora adores adoras  aça~o aço~es  ante antes  ância"""
VERB_SUFFIXES = """
    ar ares armos ardes arem  er eres ermos erdes erem  ir ires irmos irdes irem
    as amos ais am  es emos eis em  imos is
    ei aste ou ámos astes aram  este eu estes eram  iste iu istes iram
    ava avas ávamos áveis avam  ia ias íamos íeis iam
    ara aras áramos áreis  era eras éramos éreis  ira iras íramos íreis
    arei arás ará aremos areis ara~o  erei erás erá eremos ereis era~o  irei irás irá iremos ireis ira~o
    aria arias aríamos aríeis ariam  eria erias eríamos eríeis eriam  iria irias iríamos iríeis iriam
    asse asses ássemos ásseis assem  esse esses êssemos ésseis essem  isse isses íssemos ísseis issem
    ado ada ados adas  ido ida idos idas  ando endo indo"""


def make_names_unique(names: Iterable[str]) -> list[str]:
    unique_names = []
    for name in names:
        candidates = (f"{name}.{suffix}" if suffix else name for suffix in count())
        unique_names.append(
            next(candidate for candidate in candidates if candidate not in unique_names)
        )
    return unique_names


class PageParser(HTMLParser):
    """Extract the anchors and item table from a fetched page using the standard library's HTML parser."""

    def __init__(self, html: str | None):
        super().__init__()
        self.html = html
        self.anchors = []
        self.has_table = False
        self._headers = []
        self._rows = []
        self._anchor = None
        self._cell = None
        self._in_table = False
        self.feed(html or "")
        self.headers = list(map(self._shown, self._headers))
        self.rows = [list(map(self._shown, row)) for row in self._rows if row]
        self.widths = list(map(len, self.rows)) or [0]
        self.columns = make_names_unique(
            (
                (self.headers[i] or f"Unnamed: {i + 2}")
                if i < len(self.headers)
                else f"coluna_{i + 1}"
            )
            for i in range(max(self.widths))
        )
        self.items = [dict(zip(self.columns, row)) for row in self.rows]

    @property
    def status(self) -> str:
        is_ragged = (
            max(self.widths) > self.widths[0] or 0 < len(self.headers) < self.widths[0]
        )
        errors = {
            "no_html": self.html is None,
            "no_table": not self.has_table,
            "no_rows": not self.rows,
        }
        return next(
            (error for error, failed in errors.items() if failed),
            "ragged" if is_ragged else "ok",
        )

    @staticmethod
    def _shown(lines: list[str]) -> str:
        return "\n".join(" ".join(line.split()) for line in lines).strip()

    def handle_starttag(self, tag, attrs):
        attributes = dict(reversed(attrs))
        if tag == "a" and attributes.get("href") is not None:
            self._anchor = [attributes["href"], ""]
            self.anchors.append(self._anchor)
        elif (
            tag == "table"
            and attributes.get("id") == "tabelaDPL"
            and not self.has_table
        ):
            self.has_table = self._in_table = True
        elif self._in_table and tag == "tr":
            self._rows.append([])
        elif self._in_table and tag in ("td", "th"):
            self._cell = [""]
            (self._rows[-1] if tag == "td" else self._headers).append(self._cell)
        elif tag == "br" and self._cell:
            self._cell.append("")

    def handle_endtag(self, tag):
        self._anchor = None if tag == "a" else self._anchor
        self._cell = None if tag in ("td", "th", "tr", "table") else self._cell
        self._in_table = self._in_table and tag != "table"

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            for buffer in filter(None, (self._anchor, self._cell)):
                buffer[-1] += data


class NestedPageParser(HTMLParser):
    """Extract item table rows at every nesting depth using a stack of open elements. End tags must not be omitted."""

    def __init__(self, html: str | None):
        super().__init__()
        self._has_table = False
        self._open = []
        self._rows = []
        self.feed(html or "")
        row_numbers, self.rows = {}, []
        for row_no, (row, ancestors) in enumerate(
            (pair for pair in self._rows if pair[0]), 1
        ):
            row_numbers[id(row)], parent = row_no, max(
                row_numbers.get(id(ancestor), 0) for ancestor in ancestors
            )
            self.rows.append(
                (row_no, "ok", parent or None, [*map(PageParser._shown, row)])
            )
        self.outer_rows = [
            tuple(map(PageParser._shown, row))
            for row, ancestors in self._rows
            if row and len(ancestors) == 1
        ]
        if self._open or not self.rows:
            self.outer_rows = []
            self.rows = [
                (
                    0,
                    (
                        "unclosed"
                        if self._open
                        else "no_rows" if self._has_table else "no_table"
                    ),
                    None,
                    None,
                )
            ]

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            for cell in self._cells():
                cell.append("")
        is_item_table = (
            tag == "table"
            and dict(reversed(attrs)).get("id") == "tabelaDPL"
            and not self._has_table
        )
        if is_item_table or self._open and tag in ("table", "tr", "td", "th"):
            self.handle_data(" ")
            self._has_table, content = True, [""] if tag in ("td", "th") else []
            if tag == "tr":
                self._rows.append((content, [ancestor for _, ancestor in self._open]))
            elif tag == "td":
                self._open[-1][1].append(content)
            self._open.append((tag, content))

    def handle_endtag(self, tag):
        if self._open and self._open[-1][0] == tag:
            self._open.pop()
            self.handle_data(" ")

    def handle_data(self, data):
        for cell in self._cells() if self.cdata_elem not in ("script", "style") else ():
            cell[-1] += data

    def _cells(self) -> list[list[str]]:
        return [content for tag, content in self._open if tag in ("td", "th")]


def fetches(rows: list[dict]) -> list[dict]:
    """Return deduplicated fetches, oldest first, each with its parsed ``page``."""
    by_id = {row["fetch_id"]: {**row, "page": PageParser(row["html"])} for row in rows}
    return sorted(by_id.values(), key=lambda row: (row["fetched_at"], row["fetch_id"]))


def category_links(data) -> list[tuple[dict, str, str]]:
    """Return (fetch, category, url) for every link to a known category."""
    categories = {row["category"] for row in data.rows("category_names")}
    return [
        (fetch, label.strip(), BASE_URL + href)
        for fetch in fetches(data.rows("index_pages"))
        for href, label in fetch["page"].anchors
        if href.startswith("/wiki/") and label.strip() in categories
    ]


def extract_latest_items(data, urls: Iterable[str]) -> list[tuple[str, dict]]:
    """Return (url, cells) for the items in the latest fetch of each URL, in order."""
    latest = {
        fetch["url"]: fetch["page"] for fetch in fetches(data.rows("category_pages"))
    }
    return [
        (url, item)
        for url in urls
        if url in latest and latest[url].status == "ok"
        for item in latest[url].items
    ]


def ingested_items(data) -> list[tuple[str, dict]]:
    return extract_latest_items(
        data, sorted({url for _, _, url in category_links(data)})
    )


def valid_fetches_by_url(data) -> dict[str, list[dict]]:
    by_url = defaultdict(list)
    for fetch in fetches(data.rows("category_pages")):
        if fetch["page"].status == "ok":
            by_url[fetch["url"]].append(fetch)
    return by_url


def summarize_item(cells: dict) -> tuple:
    return (
        cells.get("Nome"),
        cells.get("Voc"),
        cells.get("Lvl"),
        sum(map(bool, cells.values())),
    )


def parse_csv_records(text: str | None) -> list[dict] | None:
    """Parse records with the standard library's CSV reader, or return None if the file is empty or malformed."""
    try:
        lines = list(
            filter(
                None,
                csv.reader(
                    io.StringIO((text or "").removeprefix("\ufeff"), ""), strict=True
                ),
            )
        )
    except csv.Error:
        return None
    if not lines or max(map(len, lines)) > len(lines[0]):
        return None
    names = make_names_unique(
        name or f"Unnamed: {index}" for index, name in enumerate(lines[0])
    )
    cleaned = (
        ["" if cell in NULL_MARKERS else cell for cell in line] + [""] * len(names)
        for line in lines[1:]
    )
    return [dict(zip(names, line)) for line in cleaned]


def unified_texts(records: list[dict]) -> list[str] | None:
    """Concatenate each record's text columns, or return None if there are no text columns."""
    names = dict.fromkeys(
        name
        for record in records
        for name in record
        if name not in ("tabela_origem", "url_origem")
    )
    is_number = re.compile(r"\s*[+-]?[0-9]+([.,][0-9]+)?\s*").fullmatch
    text_columns = [
        name
        for name in names
        if not all(is_number(record.get(name) or "") for record in records)
    ]
    cells = ([record.get(name) or "" for name in text_columns] for record in records)
    return (
        [
            " ".join(c for c in row if c.strip() and c not in NULL_MARKERS)
            for row in cells
        ]
        if text_columns
        else None
    )


@dataclass
class Language:
    """Apply the sample lexicon and suffix rules to text, one token at a time."""

    data: object
    words: dict = field(init=False)

    def __post_init__(self):
        self.words = {row["word"]: row for row in self.data.rows("lexicon")}
        self.rules = sorted(
            self.data.rows("suffix_rules"), key=lambda rule: -len(rule["suffix"])
        )
        self.stopwords = {
            word.lower() for word, row in self.words.items() if row["is_stopword"]
        }
        self.stopwords |= {"nenhum", "nenhuma", "desconhecido", "ninguém", "min", "oz"}

    def kept(self, text: str) -> list[str]:
        tokens = "".join(
            c if c.isalnum() or c in "%+-" else " " for c in text.lower()
        ).split()
        return [token for token in tokens if token not in self.stopwords]

    def lemmas(self, text: str) -> str:
        return " ".join(
            (self.words.get(token, {}).get("lemma") or token).lower()
            for token in self.kept(text)
        )

    def stems(self, text: str) -> str:
        return " ".join(map(self._stem, self.kept(text)))

    def _stem(self, token: str) -> str:
        for rule in self.rules:
            if (
                token.endswith(rule["suffix"])
                and len(token) - len(rule["suffix"]) >= rule["min_stem"]
            ):
                return token.removesuffix(rule["suffix"]) + rule["replacement"]
        return token

    def vector(self, text: str) -> np.ndarray:
        word_vectors = (
            self.words.get(word, {}).get("word_vector")
            for word in re.findall(r"[^\W_]+", text.lower())
        )
        return sum(map(np.array, filter(is_usable, word_vectors)), np.zeros(64))


def snowball_stem(token: str) -> str:
    """Stem a token by following the published Portuguese Snowball algorithm step by step."""
    word = token.replace("ã", "a~").replace("õ", "o~")
    shape = "".join("v" if letter in "aeiouáéíóúâêô" else "c" for letter in word)

    def index_after(pattern: str, start: int) -> int:
        index = shape.find(pattern, start)
        return len(shape) if index < 0 else index + len(pattern)

    r1 = index_after("vc", 0)
    r2 = index_after("vc", r1)
    rv = {"cv": 3, "vv": index_after("c", 2)}.get(shape[:2], index_after("v", 2))

    def replace(suffixes: str, region: int, replacement: str = "") -> bool:
        nonlocal word
        suffix = max(
            (s for s in suffixes.split() if word[region:].endswith(s)),
            key=len,
            default="",
        )
        word = word.removesuffix(suffix) + (replacement if suffix else "")
        return bool(suffix)

    rules = {
        NOUN_SUFFIXES: lambda suffix: replace(suffix, r2),
        "logia logias": lambda suffix: replace(suffix, r2, "log"),
        "uça~o uço~es": lambda suffix: replace(suffix, r2, "u"),
        "ência ências": lambda suffix: replace(suffix, r2, "ente"),
        "amente": lambda suffix: replace(suffix, r1)
        and [replace("at", r2) if replace("iv", r2) else replace("os ic ad", r2)],
        "mente": lambda suffix: replace(suffix, r2) and [replace("ante avel ível", r2)],
        "idade idades": lambda suffix: replace(suffix, r2)
        and [replace("abil ic iv", r2)],
        "iva ivo ivas ivos": lambda suffix: replace(suffix, r2) and [replace("at", r2)],
        "ira iras": lambda suffix: word.endswith("e" + suffix)
        and replace(suffix, rv, "ir"),
    }
    matches = {
        suffix: rule
        for suffixes, rule in rules.items()
        for suffix in suffixes.split()
        if word.endswith(suffix)
    }
    longest_suffix = max(matches, key=len, default=None)
    if (
        longest_suffix
        and matches[longest_suffix](longest_suffix)
        or replace(VERB_SUFFIXES, rv)
    ):
        if word.endswith("ci"):
            replace("i", rv)
    else:
        replace("os a i o á í ó", rv)
    if not replace("e é ê", rv):
        replace("ç", 0, "c")
    elif word.endswith(("gu", "ci")):
        replace("u i", rv)
    return word.replace("a~", "ã").replace("o~", "õ")


def is_usable(vector: list | None) -> bool:
    return (
        vector is not None
        and len(vector) == 64
        and None not in vector
        and np.isfinite(vector).all()
    )


def dense_items(data) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and vectors of catalogue items with a valid embedding, in ascending ID order."""
    catalogue_ids = {row["item_id"] for row in data.rows("prepared_items")}
    embeddings = {row["item_id"]: row["embedding"] for row in data.rows("item_vectors")}
    ids = sorted(
        item_id
        for item_id, vector in embeddings.items()
        if item_id in catalogue_ids and is_usable(vector)
    )
    return np.array(ids), np.array([embeddings[item_id] for item_id in ids])


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.outer(
        np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    )
    return np.divide(
        left @ right.T,
        norm_products,
        out=np.zeros_like(norm_products),
        where=norm_products > 0,
    )


def top_k(
    scores: np.ndarray, k, skip_self: bool = True, high_ids_first: bool = False
) -> list[tuple]:
    """Return each row's top hits as (row, rank, column, score), skipping NaNs. ``k`` is a scalar or one per row."""
    hits = []
    for row, (row_scores, limit) in enumerate(
        zip(scores, np.broadcast_to(k, len(scores)))
    ):
        order = np.lexsort(
            (
                np.arange(len(row_scores)) * (-1 if high_ids_first else 1),
                -row_scores.round(9),
            )
        )
        order = order[~np.isnan(row_scores[order]) & ~(skip_self & (order == row))][
            :limit
        ]
        hits += [
            (row, rank, int(column), float(row_scores[column]))
            for rank, column in enumerate(order, 1)
        ]
    return hits


def number(cell: str | None) -> float | None:
    return (
        float(cell) if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", cell or "") else None
    )


def is_substitute(base: dict, candidate: dict, tolerance: float = 20) -> bool:
    classes = [item["voc"] and item["voc"].strip(" ") for item in (base, candidate)]
    levels = [number(item["lvl"]) for item in (base, candidate)]
    return classes[0] in ("", classes[1]) and (
        None in levels or abs(levels[0] - levels[1]) <= tolerance
    )


def answer(
    request: dict, items: dict[int, dict], vectors: dict, language: Language
) -> list[tuple]:
    """Return (rank, item_id, cosine similarity) hits for a request, given the items and their eligible vectors."""
    kind, phrase, base_id = request["kind"], request["phrase"], None
    defaults = {"top_k": 10 if kind == "substitutes" else 5, "lvl_tolerance": 20}
    k, tolerance = (
        default if request.get(name) is None else request[name]
        for name, default in defaults.items()
    )
    if kind not in ("name", "substitutes", "query") or phrase is None or k < 1:
        return []
    if kind != "query":
        base_id = min(
            (item_id for item_id, item in items.items() if item["nome"] == phrase),
            default=None,
        )
    query_vector = language.vector(phrase) if kind == "query" else vectors.get(base_id)
    if query_vector is None or kind == "query" and not query_vector.any():
        return []
    ids = sorted(set(vectors) - {base_id})
    scores = cosine_similarities(
        np.array([query_vector]), np.array([vectors[item_id] for item_id in ids])
    )
    hits = [
        (rank, ids[column], score)
        for _, rank, column, score in top_k(scores, 3 * k, False, kind == "query")
    ]
    return [
        hit
        for hit in hits
        if kind != "substitutes"
        or is_substitute(items[base_id], items[hit[1]], tolerance)
    ][:k]


def close_pairs(scores: np.ndarray, threshold: float) -> list[tuple]:
    return [
        (int(i), int(j), float(scores[i, j]))
        for i, j in np.argwhere(np.triu(scores.round(9) >= threshold, 1))
    ]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
    )


def spaced_initial_centroids(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[[index * len(points) // k for index in range(k)]]
    for _ in range(10):
        labels = squared_distances(points, centroids).round(9).argmin(axis=1)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
    return centroids


def principal_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all explained variances in descending order and the first two principal axes."""
    variances, axes = np.linalg.eigh(np.cov(points.T))
    return variances[::-1], np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T[:-3:-1]]
    )
