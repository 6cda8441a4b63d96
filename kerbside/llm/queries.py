"""Predefined queries that take ``(spark, sf_dir)`` and apply each operator to a whole table.

``sf_dir`` contains ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet. Constants
ending in ``_SQL`` are DuckDB reference implementations that the tests compare against.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.sql import literals, to_aliased_columns
from kerbside.llm import (
    embeddings,
    mixing,
    near_duplicates,
    packing,
    secret_scan,
    shards,
    substrings,
    toxicity,
    url_filter,
)
from kerbside.llm.simhash import as_hex
from kerbside.llm.tokens import Vocabulary, load_vocabulary
from kerbside.session import scratch_path

# Hold out the labels of a third of the documents for evaluation.
IS_HELD_OUT = "crc32(CAST(doc_id AS string)) % 3 <=> 1"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)
WEIGHT_CYCLE = (5, 2, 1)
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 1


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def load_default_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the byte-level vocabulary from ``TOKENIZER_DIR``."""
    return load_vocabulary(spark, TOKENIZER_FILE, END_ID)


def build_toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels in ``sf_dir``, excluding the held-out set."""
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT ({IS_HELD_OUT})")
    return toxicity.train_toxicity(read_table(spark, sf_dir, "documents"), labels)


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign ``WEIGHT_CYCLE`` round-robin to the sources in code point order, nulls last."""
    cycle_idx = (
        f"(row_number() OVER (ORDER BY source NULLS LAST) - 1) % {len(WEIGHT_CYCLE)}"
    )
    weight = f"array({literals(WEIGHT_CYCLE)})[{cycle_idx}] AS weight"
    return docs.select("source").distinct().selectExpr("source", weight)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the credentials found in each document by the patterns and their learned formats."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scanner = secret_scan.learn_formats(secret_scan.label_credentials(docs))

    def count_spans(kind: str) -> str:
        return (
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    pattern_spans = f"filter(secrets, span -> span.kind != '{secret_scan.INFERRED}')"
    return secret_scan.find_secrets(docs, scanner).selectExpr(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
        count_spans(secret_scan.INFERRED),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each page's longest matching rule in ``URL_RULES`` and whether its URL is allowed."""
    values = ", ".join(f"({literals(rule)})" for rule in URL_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(host, path, verdict)")
    return url_filter.classify_urls(read_table(spark, sf_dir, "pages"), rules).drop(
        "url"
    )


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's toxicity score and prediction, and whether its label was held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return toxicity.score_toxicity(
        docs, build_toxicity_model(spark, sf_dir)
    ).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}D) AS predicted",
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates.find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents")
    )
    return groups.selectExpr(
        "doc_id", f"{as_hex('fingerprint')} AS fingerprint", "component_id"
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each vector's same-label near duplicates, its group and whether it is kept."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's sampled word count and shards under :func:`assign_cyclic_weights`."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    plan = mixing.plan_mix(docs, assign_cyclic_weights(docs))
    shard_positions = plan.draws.groupBy("row_key", "start").agg(
        *to_aliased_columns(places="sort_array(collect_list(struct(shard, position)))")
    )
    return plan.documents.join(
        shard_positions, ["row_key", "start"], "left"
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * coalesce(array_size(places), 0) AS taken",
        "concat_ws(',', transform(places, p -> concat_ws(':', p.shard, p.position))) AS places",
    )


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to shared storage as shuffled binary shards; return a row per sequence."""
    docs = read_table(spark, sf_dir, "documents")
    return shards.write_shards(
        docs, load_default_vocabulary(spark), scratch_path(spark)
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    normalised_text = (
        r"trim(regexp_replace(coalesce(text, ''), r'\s{2,}|[\x09-\x0D]', ' '))"
    )
    return substrings.remove_duplicate_substrings(docs).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalised_text}, 256) AS kept_sha256"
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
judged AS (
    SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document segment's position in the packed 2,048-token sequences."""
    return packing.plan_packing(
        read_table(spark, sf_dir, "documents"), load_default_vocabulary(spark)
    )
