"""From raw documents to training tokens, stage by stage.

Each stage takes the documents its predecessor kept, written as Parquet and
read again, so a lost executor costs one stage at most. All but the last return
the columns of ``documents``. Rows with a null or repeated id, or a null text,
are documents like any other; a null text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmetrics.llm import bpe, decontamination, near_duplicates, personal_data, quality
from snapmetrics.llm.queries import fitted_quality_model, tokenizer_file
from snapmetrics.llm.texts import read_table
from snapmetrics.plans.storage import fresh_location, write_parquet


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3."""
    model = fitted_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(spark, model)(F.col("text"))["score"] >= 0.3)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats the benchmark."""
    return decontamination.without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by markers; ``n_chars`` follows the new text."""
    masked = personal_data.personal_data_redactor()(F.col("text"))["text"]
    return (docs.withColumn("text", F.when(F.col("text").isNotNull(), masked))
            .withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode_and_decode(docs, bpe.load_automaton(tokenizer_file()))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", mask_personal_data),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), fresh_location(spark, name.replace(" ", "-")))
    return docs
