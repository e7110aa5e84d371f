"""Queries that apply the operators to entire stored tables. Each query takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from shelfwing.llm.bpe import BytePairCodec, encode_documents
from shelfwing.llm.chat import (
    load_chat_tokenizer,
    compute_conversation_digests,
    format_conversations,
    decode_conversations,
)
from shelfwing.llm.decontamination import measure_contamination
from shelfwing.llm.hard_negatives import mine_negatives
from shelfwing.llm.html_text import BlockClassifier, extract_text
from shelfwing.llm.jaccard_join import JaccardJoin
from shelfwing.llm.line_dedup import dedup_lines
from shelfwing.llm.lm_scoring import score_documents
from shelfwing.llm.periodic_runs import collapse_runs
from shelfwing.llm.positional_index import PositionalIndex
from shelfwing.llm.secret_scan import (
    KNOWN_PATTERNS,
    LONG_TOKEN_PATTERN,
    RandomnessModel,
    find_secrets,
    generate_training_samples,
)
from shelfwing.llm.top_k import quantize, top_k
from shelfwing.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from shelfwing.llm.url_filter import ALLOW, BLOCK, UrlRules
from shelfwing.sources.tables import get_table_path
from shelfwing.workspace import new_scratch_path, repartition_small_scan

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD_VOCABULARY = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_50k.json"

# Allow/block rules applied to the URLs in the pages table.
PAGE_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's columns listed in ``SCHEMAS``. Stored numeric types may be wider or narrower than declared."""
    return spark.read.parquet(get_table_path(data_dir, name)).select(
        StructType.fromDDL(SCHEMAS[name]).names
    )


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the holdout fold, the one of ``n_folds`` excluded from training."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def _digest(values: Column, separator: str) -> Column:
    return sha2(array_join(values.cast("array<string>"), separator), 256)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its known-pattern matches, and all spans."""
    documents = read_table(spark, data_dir, "documents")
    secrets_df = find_secrets(
        documents, RandomnessModel.fit(generate_training_samples(documents))
    )

    def format_spans(*kinds: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind.isin(*kinds))
        return transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )

    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]
    count_cols = [
        size(format_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in (*known_kinds, LONG_TOKEN_PATTERN.kind)
    ]
    return secrets_df.select(
        "doc_id",
        *count_cols[:-1],
        _digest(format_spans(*known_kinds), ",").alias("base_sha256"),
        array_join(format_spans(*known_kinds, LONG_TOKEN_PATTERN.kind), ",").alias(
            "spans"
        ),
        count_cols[-1],
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six of seven folds."""
    return score_documents(
        repartition_small_scan(read_table(spark, data_dir, "documents")), held_out(7)
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as text and token ids, with a loss mask selecting the assistant's tokens."""
    return format_conversations(
        read_table(spark, data_dir, "conversations"),
        load_chat_tokenizer(CHAT_VOCABULARY),
    )


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training, decode them from their token ids and masks, and return digests."""
    tokenizer = load_chat_tokenizer(CHAT_VOCABULARY)
    return compute_conversation_digests(
        decode_conversations(format_conversations(turns, tokenizer), tokenizer)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for every 100th embedding, quantized to steps of 1/1024."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), 1024)
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(repartition_small_scan(pages), BlockClassifier.fit(pages))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard threshold 0.8, five-word shingles)."""
    return JaccardJoin(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    ).link_counts()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that duplicate earlier ones, and report the lines removed from each document."""
    deduped_df = dedup_lines(read_table(spark, data_dir, "documents"))
    return deduped_df.withColumn("n_removed", size("removed_lines").cast("bigint"))


def encode_with_digests(documents: DataFrame) -> DataFrame:
    """Tokenize each document and return ``n_tokens``, digests of the token ids and decoded text, and the ``ids``."""
    return encode_documents(
        documents, BytePairCodec(WORD_VOCABULARY), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _digest(col("ids"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return encode_with_digests(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    ).drop("ids")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on three of four folds of the stored labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out(4))
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it meets the threshold."""
    scores = score_toxicity(
        repartition_small_scan(read_table(spark, data_dir, "documents")),
        train_toxicity_model(spark, data_dir),
    )
    return scores.select(
        "doc_id",
        held_out(4),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items, and count additional items that match approximately."""
    index = PositionalIndex.build(
        read_table(spark, data_dir, "documents"), new_scratch_path(spark, "postings")
    )
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark"), slop=2
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
        size("near_item_ids").cast("bigint").alias("n_near_items"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and allow/block verdict."""
    rule_structs = (
        struct(lit(rule).alias("rule"), lit(verdict).alias("verdict"))
        for rule, verdict in PAGE_RULES.items()
    )
    rules = UrlRules(spark.range(1).select(inline(array(*rule_structs))))
    verdicts_df = rules.judge(read_table(spark, data_dir, "pages"))
    return verdicts_df.select(col("page_id").cast("bigint"), "judgement.*")


def summarize_periodic_runs(documents: DataFrame) -> DataFrame:
    """Return each document's periodic run count, longest run, and digests of its runs and collapsed text."""
    sort_keys_sql = "transform(runs, run -> struct(-run.length AS shortness, run.start, run.period, run))"
    runs_csv_sql = "array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, chr(10))), '')"
    collapsed_df = collapse_runs(documents).withColumn(
        "longest", expr(f"array_min({sort_keys_sql}).run")
    )
    return collapsed_df.selectExpr(
        "doc_id",
        "bigint(size(runs)) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2({runs_csv_sql}, 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
        "n_words",
        "n_dropped",
    )


def collapsed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs and its text with those runs collapsed."""
    return collapse_runs(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )


def read_labelled_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table, including its ``label`` column."""
    return spark.read.parquet(get_table_path(data_dir, "embeddings")).select(
        "vec_id", "label", "embedding"
    )


def mine_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine five positives for every 100th embedding and five hard negatives per positive, quantized to steps of 1/256."""
    return mine_negatives(
        quantize(embeddings, 256, keep=["label"]), col("vec_id") % 100 == 0
    )


def training_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (anchor, positive, hard negative) triplets from the stored embeddings and their labels."""
    return mine_triplets(read_labelled_vectors(spark, data_dir))
