"""The command line: any job on a data folder, or one stage at a time on files of your own."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from itemlens import models, plans, streaming
from itemlens.catalogue import Catalogue, PublishedCatalogue
from itemlens.conventions import LEVEL_TOLERANCE, REPRESENTATIONS, TOP_K
from itemlens.errors import ItemlensError
from itemlens.ml import load_model, save_model
from itemlens.operators import page_tables
from itemlens.operators.content_tree import ContentTree, build_leaves
from itemlens.operators.encoders import Encoder, WordVectorEncoder
from itemlens.operators.links import DEFAULT_SITE, Site
from itemlens.operators.max_score import search_index
from itemlens.operators.skip_gram import SkipGram, train_skip_gram
from itemlens.operators.term_vectors import (
    DEFAULT_PRUNING,
    Pruning,
    TermVectors,
    select_texts,
    choose_text_column,
)
from itemlens.operators.text_preparation import Lexicon
from itemlens.operators.text_search import distinct_phrases
from itemlens.operators.tokenizing import RuleTokenizer
from itemlens.plans import csv_exchange, ingest
from itemlens.plans.crawl import extract_nested_rows
from itemlens.plans.publishing import items_as_of
from itemlens.plans.saved_model import build_clustering_pipeline
from itemlens.plans.text import run_preprocessing
from itemlens.plans.vector_run import VectorRun, run_vectors, saved_hits
from itemlens.session import get_session
from itemlens.settings import STORED_VECTOR_WIDTH
from itemlens.sources import filesystem
from itemlens.sources.files import read_dataset, read_saved_pages
from itemlens.sources.formats import CSV, PARQUET
from itemlens.sources.item_store import ItemStore
from itemlens.sources.tables import Outputs, Table
from itemlens.sources.term_index import TermIndex
from itemlens.sources.vector_store import VectorStore
from itemlens.streaming.runner import Schedule


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the functions in ``plans`` and ``streaming`` whose first parameters are ``spark`` and ``data_dir``."""
    modules = (
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    job = jobs()[args.job]
    options = {
        "output_dir": args.output_dir,
        "schedule": Schedule(args.interval),
        "site": _build_site(args),
    }
    job_params = inspect.signature(job).parameters
    if "model" in job_params:
        options["model"] = models.sentence_transformer(args.model_name)
    if args.vector_width:
        spark.conf.set(STORED_VECTOR_WIDTH.key, str(args.vector_width))
    result = job(
        spark,
        args.data_dir,
        **{name: value for name, value in options.items() if name in job_params},
    )
    return Table(spark, args.result).replace(result).read() if args.result else result


def _links(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    categories = spark.read.text(filesystem.require_path(spark, args.categories)).toDF(
        "category"
    )
    pages = read_saved_pages(spark, args.pages)
    return ingest.write_link_list(
        pages, categories, Outputs(spark, args.output_dir), _build_site(args)
    ).read()


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    links = read_dataset(spark, args.links, "link_id").selectExpr(
        "bigint(link_id) AS link_id", "url"
    )
    extraction = page_tables.extract_items(
        links, read_saved_pages(spark, args.pages), _build_site(args), args.keep_ragged
    )
    ingest.save_extraction(extraction, Outputs(spark, args.output_dir))


def _rows(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    pages = read_saved_pages(spark, args.pages).select("url", "html")
    return extract_nested_rows(
        pages, Outputs(spark, args.output_dir), _build_site(args)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return csv_exchange.load_catalogue(args.files, Outputs(spark, args.output_dir))


def _substitutes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    outputs = Outputs(spark, args.output_dir)
    substitutes = csv_exchange.substitutes_from_csv(
        args.files, outputs, encoder=_load_encoder(spark, args)
    )
    return outputs.table("substitutes").replace(substitutes).read()


def _preprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    words = (
        read_dataset(spark, args.lexicon)
        if args.lexicon
        else Lexicon.portuguese(spark).words
    )
    exceptions = {split.replace("|", ""): split.split("|") for split in args.exceptions}
    use_rule_tokenizer = args.split_units is not None or exceptions
    tokenizer = (
        RuleTokenizer(args.split_units or (), exceptions)
        if use_rule_tokenizer
        else None
    )
    lexicon = Lexicon(
        words,
        args.suffix_rules and read_dataset(spark, args.suffix_rules),
        args.stopwords,
        tokenizer,
    )
    output = Table(
        spark, args.output, file_format=CSV if args.format == "csv" else PARQUET
    )
    run_preprocessing(
        read_dataset(spark, args.dataset, args.id_col), args.id_col, lexicon, output
    )


def _vectorize(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    queries = None
    if args.query is not None:
        request_sql = (
            "SELECT 0L AS request_id, 'query' AS kind, ? AS phrase, ? AS wanted"
        )
        queries = distinct_phrases(spark.sql(request_sql, [args.query, args.top_k]))
    similarity_options = {
        "similarity": args.similarity,
        "threshold": args.threshold,
        "top_k": args.neighbours,
    }
    run = replace(
        _build_vector_run(spark, args, args.run),
        queries=queries,
        incremental=args.incremental,
        **similarity_options,
    )
    store = run_vectors(spark, args.dataset, Outputs(spark, args.output_dir), run)
    return None if queries is None else saved_hits(store.folder).read().orderBy("rank")


def _changes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stored_tree = VectorStore(Outputs(spark, args.vectors_dir)).content()
    return stored_tree.changes(
        ContentTree.build(build_leaves(_load_texts(spark, args)))
    ).orderBy("id")


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    texts = _load_texts(spark, args)
    model = train_skip_gram(
        texts,
        TermVectors.fit(texts).require_terms(),
        SkipGram(args.width, epochs=args.epochs),
    )
    Table(spark, args.output).replace(model.table)


def _fit(spark: SparkSession, args: argparse.Namespace) -> None:
    save_model(
        spark,
        build_clustering_pipeline("text", "id", args.clusters).fit(
            _load_texts(spark, args)
        ),
        args.model_dir,
    )


def _place(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    model = load_model(spark, args.model_dir)
    text_col = model.stages[0].getInputCol()
    features_col = model.stages[0].getOutputCol()
    predictions = model.transform(
        _load_texts(spark, args).toDF(args.id_col, text_col)
    ).drop(text_col, features_col)
    return Table(spark, args.output).replace(predictions).read()


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    items = read_dataset(spark, args.dataset, args.id_col)
    vectors = read_dataset(spark, args.vectors)
    vectors = vectors.withColumnRenamed(
        args.id_col if args.id_col in vectors.columns else "id", "item_id"
    )
    ItemStore.publish(
        items.withColumnRenamed(args.id_col, "item_id"),
        vectors,
        Outputs(spark, args.store),
    )


def _find(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = ItemStore(Outputs(spark, args.store))
    if args.show == "namesakes":
        return store.named(args.name).orderBy("match_no")
    catalogue = PublishedCatalogue(store)
    return (
        catalogue.similar_to(args.name)
        if args.show == "similar"
        else catalogue.substitutes_for(args.name)
    )


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    texts = _load_texts(spark, args)
    outputs = Outputs(spark, args.index_dir)
    if args.incremental and TermIndex.exists(outputs):
        TermIndex(outputs).revised(texts)
    else:
        TermIndex.build(
            TermVectors.fit(
                texts, Pruning(args.min_documents, args.max_share)
            ).require_terms(),
            outputs,
        )


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = spark.sql("SELECT 0L AS id, ? AS text, ? AS k", [args.query, args.top_k])
    hits = search_index(TermIndex(Outputs(spark, args.index_dir)), query)
    return hits.selectExpr("rank", "other_id AS id", "similarity").orderBy("rank")


def _as_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    items = items_as_of(spark, args.history_dir, args.time)
    return Table(spark, args.output).replace(items).read() if args.output else items


def _analyze(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _open_catalogue(spark, args).analyze(
        args.output_dir, args.method, args.clusters, args.threshold
    )


def _recommend(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    catalogue = _open_catalogue(spark, args)
    options = {} if args.top_k is None else {"top_k": args.top_k}
    if args.query is not None:
        return catalogue.search(args.query, **options)
    if args.name is not None:
        return catalogue.similar_to(args.name, args.method, **options)
    return catalogue.substitutes_for(
        args.substitutes, args.method, lvl_tolerance=args.lvl_tolerance, **options
    )


def _build_site(args: argparse.Namespace) -> Site:
    return Site(args.base_url, args.link_prefix, args.start_path, args.table_id)


def _load_encoder(spark: SparkSession, args: argparse.Namespace) -> Encoder | None:
    if args.word_vectors:
        return WordVectorEncoder(
            read_dataset(spark, args.word_vectors), width=args.width
        )
    return models.sentence_transformer(args.model_name) if args.model_name else None


def _load_texts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    df = read_dataset(spark, args.dataset, args.id_col)
    return select_texts(df, args.id_col, choose_text_column(df, args.text_col))


def _build_vector_run(
    spark: SparkSession, args: argparse.Namespace, methods: Sequence[str]
) -> VectorRun:
    pruning = Pruning(args.min_documents, args.max_share)
    return VectorRun(
        args.text_col, args.id_col, methods, _load_encoder(spark, args), pruning=pruning
    )


def _open_catalogue(spark: SparkSession, args: argparse.Namespace) -> Catalogue:
    run = _build_vector_run(spark, args, [args.method])
    if args.exports_dir:
        items = read_dataset(spark, args.dataset, args.id_col)
        return Catalogue.from_exports(items, args.exports_dir, run.encoder, args.id_col)
    return Catalogue.open(spark, args.dataset, args.vectors_dir, run)


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    names = ("site", "dataset", "text", "vectors", "pruning", "catalogue")
    parsers = {name: argparse.ArgumentParser(add_help=False) for name in names}
    for name, default in vars(DEFAULT_SITE).items():
        parsers["site"].add_argument(
            f"--{name.replace('_', '-')}", default=default, help="default: %(default)s"
        )

    parsers["dataset"].add_argument(
        "--dataset", required=True, help="a CSV or Parquet file or folder of items"
    )
    parsers["dataset"].add_argument(
        "--id-col", default="item_id", help="made from row positions if absent"
    )

    parsers["text"].add_argument(
        "--text-col", help="default: lemmas, else texto_normalizado"
    )
    help_text = "a bound on the texts that hold a kept term; default: %(default)s"
    parsers["pruning"].add_argument(
        "--min-documents",
        type=int,
        default=DEFAULT_PRUNING.min_documents,
        help=help_text,
    )
    parsers["pruning"].add_argument(
        "--max-share", type=float, default=DEFAULT_PRUNING.max_share, help=help_text
    )

    parsers["vectors"].add_argument(
        "--width", type=int, default=64, help="numbers per word vector"
    )
    encoder_group = parsers["vectors"].add_mutually_exclusive_group()
    encoder_group.add_argument(
        "--word-vectors",
        help="a Parquet table of word, word_vector, or the output of train",
    )
    encoder_group.add_argument(
        "--hashed",
        action="store_true",
        help="fold TF-IDF into dense vectors (the default)",
    )
    encoder_group.add_argument(
        "--model-name",
        nargs="?",
        const=models.MULTILINGUAL_SENTENCE_MODEL,
        help="a sentence model for dense vectors",
    )

    parsers["catalogue"].add_argument(
        "--vectors-dir", help="stored vectors; computed on the fly if incomplete"
    )
    parsers["catalogue"].add_argument(
        "--exports-dir", help="semicolon matrices to take the vectors from instead"
    )
    parsers["catalogue"].add_argument(
        "--method", default="dense", help="dense, tfidf or bow"
    )
    return parsers


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("itemlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, action: Callable | None, help_text: str, *parents: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, parents=[parent_parsers[key] for key in parents]
        )
        command_parser.set_defaults(action=action)
        return command_parser

    add_command("jobs", None, "list the jobs that 'run' accepts")

    run = add_command("run", _run, "run a job on a folder of Parquet tables", "site")
    run.add_argument("job", choices=sorted(jobs()), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "--output-dir",
        help="where the job stores its tables; give the same one to resume",
    )
    run.add_argument("--result", help="a folder to store the job's result in")
    run.add_argument(
        "--vector-width", type=int, help="numbers per stored vector; default: 64"
    )
    run.add_argument(
        "--model-name",
        default=models.MULTILINGUAL_SENTENCE_MODEL,
        help="for jobs that need a model",
    )
    run.add_argument(
        "--interval",
        help="keep a streaming job running, with a batch this often, e.g. '1 minute'",
    )

    links = add_command(
        "links", _links, "collect category links from saved index pages", "site"
    )
    links.add_argument(
        "--categories",
        required=True,
        help="a text file with one category name per line",
    )

    extract = add_command(
        "extract", _extract, "extract the item tables of listed saved pages", "site"
    )
    extract.add_argument(
        "--links", required=True, help="a CSV file or folder with a url column"
    )
    extract.add_argument(
        "--keep-ragged",
        action="store_true",
        help="keep tables whose rows differ in width",
    )
    rows = add_command(
        "rows",
        _rows,
        "extract the rows of saved pages' item tables, those of inner tables too",
        "site",
    )
    for subparser in (links, extract, rows):
        subparser.add_argument(
            "--pages",
            required=True,
            help="a folder of files named <percent-encoded url>.html",
        )

    load = add_command(
        "load", _load, "unite CSV files with differing headers into one typed catalogue"
    )
    substitutes = add_command(
        "substitutes",
        _substitutes,
        "go from CSV files to substitutes for every name",
        "vectors",
    )
    for subparser in (load, substitutes):
        subparser.add_argument("--files", required=True, help="a folder of CSV files")

    preprocess = add_command(
        "preprocess",
        _preprocess,
        "add the six text columns to an item table",
        "dataset",
    )
    preprocess.add_argument("--output", required=True)
    preprocess.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    preprocess.add_argument(
        "--lexicon",
        help="a Parquet word list; default: Portuguese stopwords and no lemmas",
    )
    preprocess.add_argument(
        "--suffix-rules", help="a Parquet table of stemming rules; default: Snowball"
    )
    preprocess.add_argument(
        "--stopwords", nargs="*", default=(), help="further stopwords"
    )
    preprocess.add_argument(
        "--split-units",
        nargs="*",
        help="part numbers from signs, common units and any named here",
    )
    preprocess.add_argument(
        "--exceptions",
        nargs="*",
        default=(),
        help="pieces with a fixed split, such as 5g or d|o",
    )

    vector_parents = ("dataset", "text", "vectors", "pruning")
    vectorize = add_command(
        "vectorize", _vectorize, "compute and store vectors", *vector_parents
    )
    vectorize.add_argument(
        "--run", nargs="+", default=REPRESENTATIONS, help="any of bow, tfidf and dense"
    )
    vectorize.add_argument(
        "--similarity", help="also save the close pairs under this method"
    )
    vectorize.add_argument(
        "--neighbours",
        type=int,
        help="save each row's nearest others instead of the close pairs",
    )
    vectorize.add_argument(
        "--incremental",
        action="store_true",
        help="encode only texts that the folder has not seen",
    )
    vectorize.add_argument("--query", help="also search for this text")
    vectorize.add_argument("--top-k", type=int, default=TOP_K)

    changes = add_command(
        "changes",
        _changes,
        "list the ids whose text is not that of stored vectors",
        "dataset",
        "text",
    )
    changes.add_argument("--vectors-dir", required=True)

    train = add_command(
        "train", _train, "train word vectors for --word-vectors", "dataset", "text"
    )
    train.add_argument("--width", type=int, default=SkipGram.width)
    train.add_argument("--epochs", type=int, default=SkipGram.epochs)

    fit = add_command(
        "fit", _fit, "save vocabulary, clusters and map as one model", "dataset", "text"
    )
    place = add_command(
        "place",
        _place,
        "give texts their cluster and place under a saved model",
        "dataset",
        "text",
    )
    for subparser in (fit, place):
        subparser.add_argument("--model-dir", required=True)
    for subparser in (train, place):
        subparser.add_argument("--output", required=True)

    publish = add_command(
        "publish",
        _publish,
        "store items and vectors for joins and look-ups by name",
        "dataset",
    )
    publish.add_argument(
        "--vectors",
        required=True,
        help="a Parquet table with the same ids, such as <vectors>/dense",
    )
    find = add_command(
        "find", _find, "show the stored items of one name, or what to recommend for it"
    )
    find.add_argument("--name", required=True)
    find.add_argument(
        "--show", choices=("namesakes", "similar", "substitutes"), default="namesakes"
    )
    for subparser in (publish, find):
        subparser.add_argument("--store", required=True, help="the folder of the store")

    index = add_command(
        "index",
        _index,
        "store an inverted index for free-text search",
        "dataset",
        "text",
        "pruning",
    )
    index.add_argument(
        "--incremental",
        action="store_true",
        help="keep the vocabulary and write only changed texts",
    )
    search = add_command(
        "search", _search, "show the indexed texts that match a query best, by TF-IDF"
    )
    search.add_argument("--query", required=True)
    search.add_argument("--top-k", type=int, default=TOP_K)
    for subparser in (index, search):
        subparser.add_argument("--index-dir", required=True)

    as_of = add_command("as-of", _as_of, "read the items that were valid at some time")
    as_of.add_argument(
        "--history-dir", required=True, help="the output folder of the job item_history"
    )
    as_of.add_argument("--time", required=True, help="such as '2024-03-15 12:00'")
    as_of.add_argument("--output")

    analyze = add_command(
        "analyze",
        _analyze,
        "save clusters, a map and close pairs",
        *vector_parents,
        "catalogue",
    )
    for subparser in (analyze, fit):
        subparser.add_argument(
            "--clusters", type=int, help="default: 3 to 6, by the number of items"
        )
    for subparser in (vectorize, analyze):
        subparser.add_argument(
            "--threshold", type=float, help="the least cosine of a close pair"
        )
    for subparser in (links, extract, rows, load, substitutes, vectorize, analyze):
        subparser.add_argument("--output-dir", required=True)

    recommend = add_command(
        "recommend", _recommend, "answer one request", *vector_parents, "catalogue"
    )
    request_group = recommend.add_mutually_exclusive_group(required=True)
    request_group.add_argument("--name", help="items like this one")
    request_group.add_argument("--query", help="items that match this text")
    request_group.add_argument("--substitutes", help="substitutes for this item")
    recommend.add_argument("--top-k", type=int)
    recommend.add_argument("--lvl-tolerance", type=float, default=LEVEL_TOLERANCE)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show its result, limited to ``top_k`` rows if set and 50 otherwise."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, job in sorted(jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("itemlens").setLevel(logging.INFO)
    try:
        result = args.action(get_session(), args)
    except ItemlensError as error:
        raise SystemExit(f"itemlens: {error}") from error
    if result is not None:
        result.show(getattr(args, "top_k", None) or 50, truncate=60)
