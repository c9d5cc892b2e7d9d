"""From raw documents to training tokens.

Five stages, each a function of the session, the documents that the stage
before left, and the folder of tables. The first takes the table ``documents``
and numbers its rows; every stage but the last returns the columns of
``documents`` and that ``row_key``. Between two stages the documents are
written to the folder that the session's ``spark.checkpoint.dir`` names and
read again, so a lost executor never repeats more than one stage.

Stages tell rows apart by ``row_key`` alone, so rows that repeat a ``doc_id``
or have none are judged one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import bpe, language, near_duplicates, personal_data, winnowing
from larder.session import new_run_dir
from larder.sources.tables import read_source


#: Tells every row from all others, also where ``doc_id`` does not.
ROW_KEY = "row_key"
#: A text is taken to be in a language if that is at least as likely as all others together.
LEAST_SCORE = 0.5


def _without(docs: DataFrame, bad: DataFrame) -> DataFrame:
    """Leave out the rows whose keys are the one column of ``bad``.

    The keys are written first: Spark then knows how few they are, and need
    not shuffle the texts to leave them out.
    """
    folder = new_run_dir(docs.sparkSession, "left-out")
    bad.toDF("bad").write.parquet(folder)
    return docs.join(docs.sparkSession.read.parquet(folder), F.col(ROW_KEY) == F.col("bad"), "left_anti")


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are in a known language; number them and name it.

    Null and empty texts, those without any letter, and those that no language
    fits are left out. The model learns from the documents' own ``lang`` and
    fills it in where it is null. If none is given, all texts with letters stay
    and all languages stay null.
    """
    model = language.fit_languages(docs)
    found = language.identify_language(docs.where(F.col("text").rlike(r"\p{L}")), model, id_col=None)
    if model.languages:
        found = found.where(F.col("score") >= LEAST_SCORE)
    lang = F.coalesce("lang", F.nullif("lang_pred", F.lit(language.UNKNOWN)))
    return found.withColumn("lang", lang).drop("lang_pred", "score").withColumn(ROW_KEY, F.monotonically_increasing_id())


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, 80 per cent alike.

    It is the one with the smallest ``doc_id``.
    """
    by_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW_KEY)
    found = near_duplicates.near_duplicate_groups(docs.select(by_id.alias("doc"), "text"), id_col="doc")
    return _without(docs, found.where("not kept").select(f"doc.{ROW_KEY}"))


def clear_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents with one word in twenty or more inside benchmark passages."""
    rows = docs.select(F.col(ROW_KEY).alias("doc_id"), "text")
    found = winnowing.contamination(rows, read_source(spark, tables_dir, "benchmark"))
    return _without(docs, found.where("contaminated").select("doc_id"))


def personal_data_masked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    return personal_data.mask_personal_data(docs)


def training_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, its language, and the text that they decode to."""
    definition = bpe.read_tokenizer()
    rows = docs.select(F.struct("doc_id", "lang").alias("doc"), "text")
    return bpe.decode_tokens(bpe.encode_texts(rows, definition, id_col="doc"), definition).select(
        "doc.doc_id", "doc.lang", F.size("tokens").cast("bigint").alias("n_tokens"), "tokens", "decoded"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", clear_of_benchmarks),
    ("personal_data", personal_data_masked),
    ("tokens", training_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = new_run_dir(spark, "corpus")
    docs = read_source(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
