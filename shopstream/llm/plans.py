"""Plans that run each operator on a full corpus with production settings, some with equivalent DuckDB SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    trim,
)

from shopstream.llm.corpus import read_table
from shopstream.llm.cross_entropy import cross_entropy_difference
from shopstream.llm.decontamination import find_benchmark_passages
from shopstream.llm.imatch import build_lexicon, with_fingerprints
from shopstream.llm.language import identify_languages, train_language_model
from shopstream.llm.main_text import extract_main_text
from shopstream.llm.pieces import encode_pieces, load_model
from shopstream.llm.repeats import remove_repeated_passages
from shopstream.llm.simhash import find_near_duplicate_groups
from shopstream.llm.site_lines import drop_boilerplate_lines
from shopstream.llm.tasks import as_text
from shopstream.llm.url_rules import Rule, apply_url_rules

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match fingerprint using a lexicon built from the full corpus."""
    documents = read_table(spark, data_dir, "documents")
    return with_fingerprints(documents, build_lexicon(documents)).select(
        "doc_id", "fingerprint"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled high-quality and non-toxic as the target."""
    target = read_table(spark, data_dir, "labels").filter("quality = 1 AND toxic = 0")
    return cross_entropy_difference(read_table(spark, data_dir, "documents"), target)


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that repeat across documents from the same source."""
    cleaned = drop_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped")


TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH numbered AS MATERIALIZED (
    SELECT *, row_number() OVER () AS page, count(*) OVER (PARTITION BY source) AS host_pages
    FROM (SELECT doc_id, source, text FROM documents)
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT page, source, host_pages, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM (SELECT *, string_split(text, chr(10)) AS parts FROM numbered)
    )
), judged AS (
    SELECT *, content <> '' AND pages >= 3 AND pages / host_pages > 0.02 AS dropped
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, content) AS pages FROM lines)
), kept AS (
    SELECT page, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '') AS text,
        count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped
    FROM judged GROUP BY page
)
SELECT doc_id, source, kept.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM numbered LEFT JOIN kept USING (page)
"""


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether `URL_RULES` allow or block each page."""
    verdicts = apply_url_rules(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}),
parts AS (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN LATERAL (
    SELECT rules.host || rules.path AS rule, verdict FROM rules
    WHERE ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
    ORDER BY length(rule) DESC LIMIT 1
) ON true
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a quarter of the documents `held_out` from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(as_text("doc_id")) % 4 == 2
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "lang_pred", "score"
    )


def repeated_passage_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages found in earlier documents; return removed word counts and a digest of the remaining words."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_PASSAGE_DIGESTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position
    FROM texts
), windows AS (
    SELECT *, CASE WHEN position + 12 <= n_words THEN string_agg(word, ' ')
        OVER (PARTITION BY row ORDER BY position ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) END AS phrase
    FROM words
), repeats AS (
    SELECT *, coalesce(phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase), false) AS repeated
    FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row ORDER BY position ROWS 12 PRECEDING) AS removed FROM repeats
), kept AS (
    SELECT row, count(*) FILTER (removed) AS n_removed,
        string_agg(word, ' ' ORDER BY position) FILTER (NOT removed) AS text
    FROM judged GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row)
"""


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether decoding restores its text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(documents, load_model(spark), verify=True)
    n_tokens = coalesce(array_size("token_ids"), lit(0)).cast("long")
    return encoded.select(
        "doc_id", "token_ids", n_tokens.alias("n_tokens"), "round_trip"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark passages and a digest of the matching item ids."""
    hits = find_benchmark_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark)
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY row ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM (SELECT row, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts)
), windows AS (
    SELECT id::VARCHAR AS item, phrase, len(phrase) AS size FROM ahead WHERE is_item AND (size = 10 OR position = 1)
), phrases AS (
    SELECT row, position, phrase[:size] AS phrase
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(phrase) WHERE NOT is_item
), hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT row, item, unnest(range(position, position + size)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.row IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row) WHERE NOT is_item
"""
