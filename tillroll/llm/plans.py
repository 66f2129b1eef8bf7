"""Plans that run the corpus operators on stored tables, each a function of ``(spark, data_dir)``.

``data_dir`` contains ``<name>.parquet`` for the tables ``documents``, ``labels``, ``benchmark``,
``pages`` and ``conversations``. Each plan reports on every row, replacing large values with digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import warc
from tillroll.llm.chat import render_perspectives
from tillroll.llm.decontamination import find_contamination
from tillroll.llm.documents import word_digest
from tillroll.llm.mixing import plan_mix
from tillroll.llm.quality import score_quality
from tillroll.llm.simhash import near_duplicate_groups
from tillroll.llm.substrings import remove_repeated_passages
from tillroll.llm.toxicity import predict_toxicity, train_toxicity_model
from tillroll.scratch import materialize, create_scratch_folder
from tillroll.session import tune_shuffle_partitions
from tillroll.sources.filesystem import Folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. The first read sets the shuffle partition count unless already configured."""
    path = f"{data_dir}/{name}.parquet"
    tune_shuffle_partitions(spark, Folder(spark, path).size())
    return spark.read.parquet(path)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    folder = create_scratch_folder(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    digest = F.struct(
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    pages = warc.captured_pages(warc.scan_archives(spark, folder)).withColumn(
        "payload", digest
    )
    return warc.resolve_revisits(materialize(pages, "captured-pages")).select(
        "page_id", "payload.*", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, probability of good quality and filter decision."""
    return score_quality(read_corpus_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "p_good"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on an 80% split of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    scores = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        predict_toxicity("text", model).alias("score"),
    )
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and a digest of the rest."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.withColumn("kept", word_digest("text")).select(
        "document.doc_id",
        (F.col("kept.n_words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.col("kept.sha256").alias("kept_sha256"),
        "longest_repeat",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), carry=["doc_id"])
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "source",
        "copies",
    )


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from every participant's perspective, with its loss mask as JSON."""
    examples = render_perspectives(read_corpus_table(spark, data_dir, "conversations"))
    return examples.withColumn("loss_spans", F.to_json("loss_spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
