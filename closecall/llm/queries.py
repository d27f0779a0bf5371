"""Predefined corpus queries, each taking a SparkSession and the directory of the input tables.

Each query applies one operator to a full table and reduces large outputs to digests.
"""

import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    expr,
    lower,
    lpad,
    sha2,
    size,
)

from closecall.functions.literals import create_literal_df
from closecall.llm.byte_bpe import ByteBpeTokenizer
from closecall.llm.exact_dedup import find_exact_duplicates
from closecall.llm.license_rules import RULES, make_phrase_rule
from closecall.llm.licenses import detection_confidence, join_labels, scan_licenses
from closecall.llm.line_dedup import dedup_lines
from closecall.llm.mixing import MixPlan, plan_mix, count_sampled_words
from closecall.llm.neighbours import build_index
from closecall.llm.simhash import find_near_duplicates
from closecall.llm.token_files import read_token_files, write_token_files
from closecall.llm.tokenizing import TextTokenizer
from closecall.llm.toxicity import ToxicityModel, fit_toxicity_model
from closecall.llm.url_filter import ALLOW, BLOCK, UrlFilter, url_host, url_path
from closecall.session import new_work_dir
from closecall.sources.files import escape_glob

URL_RULES = (
    {"host": "org", "path": "/", "verdict": ALLOW},
    {"host": "example.org", "path": "/es/", "verdict": BLOCK},
    {"host": "example.org", "path": "/en/1", "verdict": BLOCK},
    {"host": "com", "path": "/fr/", "verdict": ALLOW},
    {"host": "com", "path": "/de/", "verdict": BLOCK},
)

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 2
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# These phrases are always reported, even when they overlap other detections.
BASE_LICENSE_RULES = (
    make_phrase_rule("mit", "under the mit license"),
    make_phrase_rule("apache-2", "apache license version 2"),
    make_phrase_rule("cc-by-nc", "cc by nc"),
)

SOURCE_WEIGHTS = (5, 2, 1)
N_FOLDS = 5
QUERY_STRIDE = 20
N_NEIGHBOURS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(str(data_dir))}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def plan_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus word count, with at most two epochs per source."""
    return plan_mix(
        docs, itertools.cycle(SOURCE_WEIGHTS), total_share=1.5, max_epochs=2
    )


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training."""
    return crc32(col("doc_id").cast("string")) % N_FOLDS == 0


def train_holdout_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents outside the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def encode_with_bpe(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's `token_ids`, with SHA-256 digests of the ids and the decoded bytes."""
    bpe = ByteBpeTokenizer(
        docs.sparkSession, get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return docs.select("doc_id", bpe.round_trip("text").alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("trip.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        col("trip.ids").alias("token_ids"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching URL rule and verdict for each page. Unmatched pages are allowed."""
    url_filter = UrlFilter(
        create_literal_df(spark, URL_RULES, "host string, path string, verdict string")
    )
    verdicts = read_table(spark, data_dir, "pages").select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        url_filter.judge("url").alias("ruling"),
    )
    return verdicts.select("page_id", "host", "path", "ruling.*")


def token_file_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and return each document's token offset and checksum."""
    tokenizer = TextTokenizer.from_file(
        get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), by_word=True
    )
    output_dir = new_work_dir(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, EOD_TOKEN_ID
    )
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        expr("octet_length(ids) div 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report their sources."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    score = train_holdout_toxicity_model(spark, data_dir).score("text")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the word offsets of base rule matches."""
    scan = scan_licenses(spark, "text", BASE_LICENSE_RULES + RULES)
    scanned = read_table(spark, data_dir, "documents").select(
        "doc_id", scan.alias("scan")
    )
    detections = col("scan.detections")
    base_detections = F.filter(detections, lambda detection: detection["pinned"])
    return scanned.select(
        "doc_id",
        "scan.n_words",
        size(base_detections).cast("long").alias("n_base"),
        array_min(base_detections["first_word"]).alias("first_word"),
        array_max(base_detections["first_word"]).alias("last_word"),
        join_labels(base_detections).alias("base_labels"),
        join_labels(detections).alias("labels"),
        detection_confidence(detections).alias("score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document by the default mix."""
    return count_sampled_words(
        plan_default_mix(read_table(spark, data_dir, "documents"))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top-k inner products, using every 20th vector as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return build_index(vectors).search(queries, N_NEIGHBOURS)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and decoded bytes."""
    return encode_with_bpe(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")
