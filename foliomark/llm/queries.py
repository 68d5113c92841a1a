"""Predefined queries and pipeline stages over a directory of corpus tables, using production parameters.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

import logging
import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomark.llm import bpe, maxscore, mixing, pseudonyms, simhash, warc
from foliomark.llm.expressions import empty_if_null
from foliomark.llm.quality import QualityClassifier
from foliomark.llm.toxicity import CATEGORY_SEEDS, ToxicityChain
from foliomark.settings import DEFAULTS
from foliomark.sources.filesystem import FileSystem
from foliomark.workspace import scratch_path

logger = logging.getLogger(__name__)

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIX_CONFIG = mixing.MixConfig(
    mixing.cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2
)
TOKENIZER_FILE = "word_bpe_49k.json"

PSEUDONYM_KEY_SETTING = "spark.foliomark.pseudonyms.secret"
# Fallback when the session has no key configured. It is public, so anyone can reverse pseudonyms generated with it.
DEMO_KEY = "for demonstration only"

_SMALL_TABLE_BYTES = 64 * 2**20

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(q.weights, d.weights)::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), originals AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. A single small file is repartitioned across all cores because per-row work is expensive."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    if (
        len(df.inputFiles()) == 1
        and FileSystem(spark, path).size(path) <= _SMALL_TABLE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def _is_holdout() -> Column:
    """Flag the holdout set: the quarter of documents whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet").filter(~_is_holdout())


def _fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityClassifier:
    length_bucket = F.floor(F.log2("n_chars"))
    return QualityClassifier.fit(
        docs, _read_training_labels(spark, data_dir), metadata=[length_bucket]
    )


def _get_pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, DEMO_KEY)
    if key == DEMO_KEY:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key


def _get_tokenizer(tokenizer_dir: str | None) -> bpe.Tokenizer:
    return bpe.load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and types of the PII values replaced."""
    result = pseudonyms.pseudonymise_text(F.col("text"), _get_pseudonym_key(spark))
    df = read_table(spark, data_dir, "documents").select(
        "doc_id", F.inline(F.array(result))
    )
    pii_types = F.array_join(F.sort_array(F.array_distinct("replacements.kind")), ",")
    return df.select(
        "doc_id",
        "text",
        F.size("replacements").alias("n_replaced"),
        pii_types.alias("kinds"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 20th vector, return the top 20 other vectors by inner product after quantising to steps of 1/64."""
    vector = maxscore.quantise_vector(F.col("embedding"), 64).alias("vector")
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        F.col("vec_id").alias("id"), vector
    )
    neighbours = maxscore.retrieve_top_k(
        vectors.filter(F.col("id") % 20 == 0), vectors, 20, exclude_own_id=True
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages as deduplicated WARC files (to the shared scratch directory by default) and read the records back."""
    output_dir = output_dir or scratch_path(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    captures = pages.select(
        F.col("page_id").alias("capture_id"),
        "url",
        F.col("html").cast("binary").alias("payload"),
    )
    warc.write_archives(
        warc.deduplicate(
            warc.responses(captures, DEFAULTS.as_of), min_payload_bytes=1000
        ),
        output_dir,
    )
    return warc.resolve_revisits(
        warc.read_archives(spark, output_dir, payloads=False)
    ).select(
        F.col("capture_id").alias("page_id"),
        "original.payload_bytes",
        "payload_digest",
        "record_type",
        F.when(
            F.col("refers_to") == F.col("original.record_id"),
            F.col("original.capture_id"),
        ).alias("refers_to"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near duplicates."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether it meets ``QUALITY_THRESHOLD``."""
    docs = read_table(spark, data_dir, "documents")
    score = _fit_quality_classifier(spark, docs, data_dir).score()
    scored = docs.select(
        "doc_id", _is_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity prediction, with overall and per-category probabilities."""
    docs = read_table(spark, data_dir, "documents")
    chain = ToxicityChain.fit(
        docs, _read_training_labels(spark, data_dir), seeds=CATEGORY_SEEDS
    )
    return docs.select(
        "doc_id", chain.probabilities(F.col("text")).alias("chances")
    ).select(
        "doc_id",
        (F.col("chances.toxic") > TOXICITY_THRESHOLD).alias("toxic"),
        F.col("chances.toxic").alias("score"),
        *(F.col("chances")[name].alias(f"{name}_score") for name in CATEGORY_SEEDS),
        _is_holdout().alias("held_out"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under ``MIX_CONFIG``."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG).usage()


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    round_trip = bpe.round_trip(F.col("text"), _get_tokenizer(tokenizer_dir)).alias(
        "result"
    )
    encoded = read_table(spark, data_dir, "documents").select("doc_id", round_trip)
    return encoded.select(
        "doc_id",
        F.shiftright(F.length("result.packed_ids"), 2).cast("bigint").alias("n_tokens"),
        F.sha2("result.packed_ids", 256).alias("ids_sha256"),
        F.sha2("result.decoded", 256).alias("decoded_sha256"),
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: train a quality classifier on the labelled rows of ``docs`` and drop low-quality documents.

    Texts are scored in full, with null treated as empty, and the threshold is inclusive. Duplicate rows are kept or
    dropped together. Rows with a null id are scored but not used for training, and a null ``n_chars`` gets its own
    length bucket. All columns are preserved. If no document is labelled, all are kept. Empty input gives empty output.
    """
    return _fit_quality_classifier(spark, docs, data_dir).keep_good(
        docs, QUALITY_THRESHOLD
    )


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pipeline stage: deduplicate documents, keeping the smallest id in each group of near duplicates.

    Texts are hashed in full, and null, empty and blank texts form one group. Null ids sort last. Ties between
    duplicate rows or equal ids are broken deterministically. All columns are preserved, and empty input gives
    empty output.
    """
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pipeline stage: pseudonymise PII throughout each text and adjust ``n_chars`` by the change in text length.

    All rows (including duplicates) and columns are preserved. Nulls and empty texts are unchanged, and empty input
    gives empty output.
    """
    n_chars = F.col("n_chars")
    length = F.length(empty_if_null(F.col("text")))
    pseudonymised = pseudonyms.pseudonymise(
        docs.withColumn("n_chars", n_chars - length), _get_pseudonym_key(spark)
    )
    return pseudonymised.withColumn("n_chars", n_chars + length)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: sample whole documents of any length according to ``MIX_CONFIG``, emitting one row per draw.

    Null, empty and blank texts have no words and are never sampled. The null source sorts last. Rows with the same
    id, source and text count as one document; otherwise ids may be null or non-unique. All columns are preserved,
    and empty input gives empty output.
    """
    return mixing.mix_documents(docs, replace(MIX_CONFIG, whole_documents=True))


def tokenise(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pipeline stage: return ``doc_id``, ``source``, ``token_ids`` and ``n_tokens`` for each row, without a shuffle.

    Texts are encoded without truncation, and null or empty text has no tokens. Null ids, null sources and duplicate
    rows are preserved. Other columns are dropped, and empty input gives empty output.
    """
    encoded = docs.select(
        "doc_id",
        "source",
        bpe.encode(F.col("text"), _get_tokenizer(tokenizer_dir)).alias("token_ids"),
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))
