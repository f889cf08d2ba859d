"""Jobs that run each operator with its production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    size,
    to_json,
    transform,
)

from tarmac import files
from tarmac.llm import (
    alignment,
    bpe,
    collocations,
    decontamination,
    lm_scoring,
    main_text,
    near_duplicates,
    personal_data,
    repeated_spans,
    repetition,
    sharding,
    url_filter,
    warc,
)
from tarmac.llm.frames import broadcast_if_small
from tarmac.sources.catalog import table_path
from tarmac.workspace import create_local_dataframe, materialise, resolve_output_folder

NUM_SHARDS = 16
# The crawl's allow and block rules, as (host, path, verdict).
URL_RULES = (
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
)

_ROW_GROUP_BYTES = 128 << 20


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning across all cores if it is one small file whose row group would be a single task."""
    df = read(spark, data_dir, name)
    path = table_path(data_dir, name)
    is_small_file = (
        files.is_file(spark, path)
        and files.size_in_bytes(spark, path) < _ROW_GROUP_BYTES
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism) if is_small_file else df
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    docs = read_repartitioned(spark, data_dir, "documents")
    metrics = docs.select("doc_id", repetition.measure_quality("text").alias("quality"))
    leading_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    other_cols = [
        name
        for name in metrics.schema["quality"].dataType.names
        if name not in leading_cols
    ]
    return metrics.select(
        "doc_id", *(f"quality.{name}" for name in leading_cols + other_cols)
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its assignment after adding one more shard."""
    text = coalesce(col("text"), lit("")).cast("binary")
    manifest = read(spark, data_dir, "documents").select(
        col("doc_id").cast("long"),
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        materialise(manifest), "doc_id", sharding.regular_topology(NUM_SHARDS)
    )
    return sharded.withColumn(
        "grown_shard",
        sharding.shard_of(col("doc_id"), sharding.regular_topology(NUM_SHARDS + 1)),
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC, with revisit records for duplicate payloads, then read back and describe the captures."""
    folder = resolve_output_folder(spark, out_dir)
    warc.write_warc(read(spark, data_dir, "pages"), folder)
    return warc.describe_captures(warc.read_warc(spark, folder))


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its character count."""
    pages = read_repartitioned(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    text = main_text.main_text("html", main_text.fit_block_model())
    articles = pages.select("page_id", "url", text.alias("text"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on two-word shingles, and whether deduplication keeps it."""
    similarity = near_duplicates.SimilaritySettings(shingle_words=2)
    return near_duplicates.find_near_duplicates(
        read_repartitioned(spark, data_dir, "documents"), similarity
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the number of benchmark items it overlaps."""
    docs = read(spark, data_dir, "documents")
    overlaps = decontamination.find_overlaps(docs, read(spark, data_dir, "benchmark"))
    leaks = materialise(overlaps.item_counts().toDF("leaked_id", "count"))
    flagged = docs.select("doc_id").join(
        broadcast_if_small(leaks), expr("doc_id <=> leaked_id"), "left"
    )
    n_items = coalesce("count", lit(0))
    return flagged.select(
        "doc_id", (n_items > 0).alias("contaminated"), n_items.alias("n_items")
    )


def tokenize(
    spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and the token ids."""
    # to_json comma-separates the ids without allocating an object per id, which would exhaust memory on long texts.
    ids_csv = replace(replace(to_json("token_ids"), lit("[")), lit("]"))
    return (
        bpe.ByteLevelBpe(spark, tokenizer_path)
        .encode(docs, decode_as="decoded")
        .select(
            "doc_id",
            size("token_ids").cast("long").alias("n_tokens"),
            sha2(ids_csv, 256).alias("ids_sha256"),
            sha2("decoded", 256).alias("decoded_sha256"),
            "token_ids",
        )
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of a tokenizer round trip."""
    return tokenize(spark, read_repartitioned(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def score_against_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cross-entropy difference, using those labelled good and non-toxic as the target corpus."""
    labels = read(spark, data_dir, "labels").filter(
        (col("quality") == 1) & (col("toxic") == 0)
    )
    target_ids = materialise(
        labels.select("doc_id", lit(True).alias("good")).distinct()
    )
    docs = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    return lm_scoring.score_documents(
        docs.join(broadcast_if_small(target_ids), "doc_id", "left"), col("good")
    )


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in duplicated 200-byte substrings and a digest of the remaining text."""
    return repeated_spans.summarise(
        repeated_spans.remove_repeated_spans(
            read_repartitioned(spark, data_dir, "documents")
        )
    )


def locate_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII pattern match counts by kind, a digest of the matches, and all spans as kind:start:end."""
    docs = read_repartitioned(spark, data_dir, "documents")
    model = personal_data.fit_tagger_to_corpus(docs)
    detections = docs.select(
        "doc_id", personal_data.find_personal_data("text", model).alias("found")
    )
    base_spans = F.filter("found", lambda span: span["base"])

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return detections.select(
        "doc_id",
        *map(count_matches, personal_data.BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    return collocations.find_collocations(
        read_repartitioned(spark, data_dir, "documents")
    )


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's alignment between two tokenizers and how common its token pairs are."""
    return (
        alignment.TokenAligner(spark)
        .align_corpus(read_repartitioned(spark, data_dir, "documents"))
        .documents
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked by rule, falling back to its host's links."""
    return url_filter.classify_urls(
        read(spark, data_dir, "pages"),
        create_local_dataframe(spark, URL_RULES, url_filter.RULE_COLUMNS),
    )


JOBS = (
    filter_urls,
    archive_pages,
    extract_articles,
    judge_quality,
    group_near_duplicates,
    cut_repeated_passages,
    flag_benchmark_leaks,
    locate_personal_data,
    score_against_good_text,
    mine_collocations,
    tokenize_documents,
    align_tokenizers,
    shard_documents,
)
