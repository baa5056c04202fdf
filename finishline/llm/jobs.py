"""Jobs that run the corpus operators with production settings on the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit, lower

from finishline.llm import exact_dedup, near_dedup
from finishline.llm.html_extraction import fit_content_model, extract_main_text
from finishline.llm.html_layouts import generate_synthetic_pages
from finishline.llm.language_id import identify_languages, train_language_identifier
from finishline.llm.line_dedup import deduplicate_lines
from finishline.llm.mixing import MixPlan, plan_mix
from finishline.llm.packing import pack_documents
from finishline.llm.search import quantize, top_inner_products
from finishline.llm.token_files import read_token_files, write_token_files
from finishline.llm.tokenizing import load_encoding
from finishline.llm.toxicity import toxicity_score, train_toxicity_model
from finishline.runtime import repartition_small_scan
from finishline.sources.folders import resolve_output_folder
from finishline.sources.tables import read_table

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_EPOCHS = 2
SEQUENCE_TOKENS = 4096

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "1800k"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document for a mix of 1.5 times the corpus size."""
    return plan_default_mix(read_table(spark, data_dir, "documents")).report()


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner-product neighbours of each embedding whose id is divisible by 50."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether it is the retained copy."""
    groups = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on common layouts."""
    pages = prepare_text_scan(read_table(spark, data_dir, "pages"), "page_id")
    text = extract_main_text(fit_content_model(generate_synthetic_pages())).alias(
        "text"
    )
    return pages.select("page_id", "url", text).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate shared lines and repeated spans of lines, keeping the first occurrence."""
    return deduplicate_lines(_read_documents(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.8 on five-word shingles."""
    return near_dedup.near_duplicates(_read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents is held out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold_id(3) == 1
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each chunk's position."""
    return pack_with_defaults(
        _read_documents(spark, data_dir), tokenizer_dir=tokenizer_dir
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    folder = resolve_output_folder(spark, output_dir)
    encoding = load_encoding(spark, "byte_bpe_50k.json", end_id=0, folder=tokenizer_dir)
    write_token_files(_read_documents(spark, data_dir), encoding, folder)
    return (
        read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, holding a fifth of labels out of training."""
    docs = _read_documents(spark, data_dir)
    held_out = _fold_id(5) == 0
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = docs.select(
        "doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score")
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def plan_default_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(docs, MIX_WEIGHTS, [MIX_BUDGET], MIX_EPOCHS)


def pack_with_defaults(
    docs: DataFrame, *keep: str, tokenizer_dir: str | None = None
) -> DataFrame:
    encoding = load_encoding(
        docs.sparkSession, "word_bpe_49k.json", end_id=1, folder=tokenizer_dir
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, encoding, SEQUENCE_TOKENS, [checksum, *keep])


def prepare_text_scan(scan: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repartition a scan with few splits, and cap the session's Arrow batch size if it is unset.

    Spark's default 64 MB batches would be held in several copies outside the JVM heap. The setting
    is not restored, because the job's result may be evaluated lazily. It does not affect results.
    """
    conf = scan.sparkSession.conf
    conf.set(_BATCH_SETTING, conf.get(_BATCH_SETTING, _BATCH_BYTES))
    return repartition_small_scan(scan, key)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_text_scan(read_table(spark, data_dir, "documents"))


def _fold_id(n_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. A null id is treated as an empty string."""
    return (
        crc32(coalesce(col("doc_id").cast("string"), lit("")).cast("binary")) % n_folds
    )
