"""Queries that run each corpus operator with production settings on a directory of Parquet tables.

Each query returns one row per input row. Large outputs, such as token IDs and spans, are reduced to
counts and digests so that runs can be compared.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import byte_bpe
from tallymill.llm.decontamination import Benchmark, find_leaks
from tallymill.llm.embedding_dedup import embedding_classes
from tallymill.llm.html_text import extract_main_text
from tallymill.llm.jaccard_join import cluster_near_duplicates
from tallymill.llm.language_id import fit_languages, identify_languages
from tallymill.llm.secret_scan import BASE_RULES, REPORT_RULES, find_secrets
from tallymill.llm.text_encoder import TextEncoder
from tallymill.llm.token_ids import resolve_vocabulary_path
from tallymill.llm.token_store import write_token_store
from tallymill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tallymill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlListEntry,
    classify_urls,
    mine_rules,
    assign_weak_labels,
)
from tallymill.sources.tables import read_table
from tallymill.storage import create_scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

LISTED_SITES = (
    UrlListEntry(ALLOW, "com", "/"),
    UrlListEntry(BLOCK, "example.com", "/en/"),
    UrlListEntry(ALLOW, "www.example.com", "/en/"),
    UrlListEntry(BLOCK, "net", "/es/"),
    UrlListEntry(BLOCK, "net", "/fr/"),
)

_LOWER_SQL = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to a token store, and read each back by its key."""
    encoder = TextEncoder(
        resolve_vocabulary_path(WORD_TOKENIZER), END_OF_DOCUMENT, by_word=True
    )
    docs = read_table(spark, tables, "documents")
    store = write_token_store(docs, create_scratch_path(spark, "tokens"), encoder)
    return store.fetch(store.keys(spark), packed=True).select(
        F.col("key").alias("doc_id"),
        "start",
        "n_tokens",
        F.crc32("token_ids").alias("ids_crc32"),
    )


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = Benchmark(read_table(spark, tables, "benchmark"))
    return find_leaks(_read_document_texts(spark, tables), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_LEAKS_SQL = rf"""
    WITH split AS (
        SELECT is_item, id, regexp_extract_all({_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
        FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
              UNION ALL SELECT false, doc_id, text FROM documents)),
    placed AS (SELECT *, unnest(generate_series(1, len(w))) AS i FROM split),
    windows AS (
        SELECT id AS item, least(len(w), 10) AS n, w[i:i + 9] AS words FROM placed
        WHERE is_item AND (i = 1 OR i + 9 <= len(w))),
    hits AS (
        SELECT id, item, unnest(range(i, i + n)) AS word
        FROM (SELECT id, i, n, w[i:i + n - 1] AS words
              FROM placed, (SELECT DISTINCT n FROM windows) WHERE NOT is_item)
        JOIN windows USING (n, words))
    SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item::TEXT, ',' ORDER BY item::TEXT), ''))
               AS items_sha256,
           n_hit > 0 AS contaminated
    FROM (SELECT id, len(w) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
    GROUP BY id, n_words
"""


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Link and cluster embeddings within each label at a cosine similarity threshold of 0.93."""
    return embedding_classes(read_table(spark, tables, "embeddings"))


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Report each document's secrets, with counts of assignments, access keys and hex strings.

    The span of an assignment runs from its name, such as ``token``, to the end of its value.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(spans, ",")

    return find_secrets(_read_document_texts(spark, tables), REPORT_RULES).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, excluding the 25% marked ``held_out`` from training."""
    docs = read_table(spark, tables, "documents")
    held_out = _in_fold(2, of=4)
    model = fit_languages(docs.filter(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "lang_family",
    )


def byte_token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token IDs and their decoded bytes."""
    ranks_path = resolve_vocabulary_path(BYTE_RANKS_FILE)
    return byte_bpe.encode(
        _read_document_texts(spark, tables), ranks_path, packed=True, decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_toxicity_model_with_holdout(
    spark: SparkSession, tables: str
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    labels = read_table(spark, tables, "labels").filter(~_in_fold(0, of=5))
    return fit_toxicity(_read_document_texts(spark, tables), labels)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding ``held_out`` labels from training."""
    return score_toxicity(
        _read_document_texts(spark, tables),
        train_toxicity_model_with_holdout(spark, tables),
    ).select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Classify each page by the allow/block list, falling back to rules mined from the pages."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    rules = mine_rules(assign_weak_labels(pages, LISTED_SITES))
    return classify_urls(pages, LISTED_SITES, rules).drop("url")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(
        read_table(spark, tables, "pages").select("page_id", "url", "html")
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    return cluster_near_duplicates(_read_document_texts(spark, tables))


NEAR_DUPLICATES_SQL = rf"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all({_LOWER_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(w[i:i + 4], ' ') AS shingle
        FROM (SELECT *, unnest(generate_series(1, len(w))) AS i FROM split)
        WHERE i = 1 OR i + 4 <= len(w)),
    sizes AS (
        SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1),
    sized AS (FROM shingles JOIN sizes USING (doc_id)),
    links AS (
        SELECT a.doc_id, b.doc_id AS partner FROM sized a JOIN sized b USING (shingle)
        GROUP BY 1, 2, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM split
        UNION SELECT partner, origin FROM reached JOIN links USING (doc_id))
    SELECT doc_id, n AS n_shingles, min(origin) AS component_id
    FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""


def _read_document_texts(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``of`` equals ``fold``.

    Evaluates to false for a null ID.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
