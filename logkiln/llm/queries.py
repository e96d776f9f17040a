"""Named queries over a corpus directory with `documents`, `pages`, `benchmark` and `embeddings`."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.llm.contamination import flag_contaminated
from logkiln.llm.language import identify_language, train_language_model
from logkiln.llm.lempel_ziv import remove_repeated_words
from logkiln.llm.lexical_index import build_index
from logkiln.llm.lexical_search import search
from logkiln.llm.main_text import extract_main_text
from logkiln.llm.mixing import mix_sources
from logkiln.llm.near_duplicates import group_near_duplicates
from logkiln.llm.personal_data import BASE_DETECTORS, detect_pii
from logkiln.llm.quality import evaluate_quality
from logkiln.llm.suffix_sort import remove_repeated_bytes
from logkiln.llm.url_rules import ALLOW, BLOCK, evaluate_urls
from logkiln.llm.vector_search import nearest_by_inner_product, quantize
from logkiln.storage import files

# Standard mix: source weights cycle through 3, 1 and 2, the target size is 1.5x the corpus word
# count, and no document is sampled more than twice.
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_REPEATS = 2

# Standard crawl policy, as (host, path prefix, verdict) tuples.
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

# Embeddings are quantized in steps of 1/256, and every 50th id is used as a query.
EMBEDDING_SCALE = 256
QUERY_STRIDE = 50


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Return the documents with the number of copies of each in the standard mix."""
    source_weight = F.lit(list(MIX_WEIGHTS))[
        (F.col("place") % len(MIX_WEIGHTS)).cast("int")
    ]
    return mix_sources(docs, source_weight, MIX_SHARE, MIX_MAX_REPEATS)


def repeated_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicated 35-word passages."""
    cleaned = remove_repeated_words(read_corpus_table(spark, data_dir, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    cleaned = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    span_count = F.size("spans").cast("long").alias("n_spans")
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_bytes", "n_removed", span_count, digest)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.75 over five-word shingles."""
    return group_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), keep=["page_id", "url"]
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    predictions = identify_language(
        docs, train_language_model(docs.filter(~held_out)), keep=["doc_id"]
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and matching rule under the standard crawl policy."""
    rules = spark.createDataFrame(
        pa.table([*map(list, zip(*URL_RULES))], ["host", "path", "verdict"])
    )
    evaluated = evaluate_urls(read_corpus_table(spark, data_dir, "pages"), rules)
    return evaluated.select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the base kinds, plus all detected spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return detect_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item or a near-duplicate of one."""
    docs = read_corpus_table(spark, data_dir, "documents")
    flagged = flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "n_items", "similarity")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    mixed = build_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    evaluated = evaluate_quality(
        read_corpus_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, ranked by BM25."""
    index = build_index(read_corpus_table(spark, data_dir, "documents"))
    return search(index, read_corpus_table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query embedding's top 5 neighbors by inner product, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", EMBEDDING_SCALE).alias("vector")
    )
    return nearest_by_inner_product(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )
