"""Corpus reports: each reads its tables whole, runs one operator and returns its findings.

Each takes a session and the folder that holds ``documents``, ``labels``,
``pages`` and ``benchmark`` as Parquet. Spans are written kind:start:end.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmetrics.llm import (bpe, collocations, compression, decontamination, html_text, near_duplicates,
                             personal_data, quality, recurrent_lm, repeated_passages, secrets, spelling_variants, toxicity)
from snapmetrics.llm.texts import agreed_labels, bounded_sample, id_share, measure_texts, read_table
from snapmetrics.plans.storage import reliable_checkpoint


def near_duplicate_classes(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the lowest id of its near-duplicate class."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, location, "documents"))
    return groups.select("doc_id", F.col("kept.id").alias("class_id"))


def page_main_text(spark: SparkSession, location: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, location, "pages")
    extract = html_text.text_extractor(spark, html_text.fit_weights(pages))
    return (pages.select("page_id", "url", extract(F.col("html")).alias("found"))
            .select("page_id", "url", "found.text", "found.n_chars"))


def compression_rules(spark: SparkSession, location: str) -> DataFrame:
    """Word and repetition counts of every document and whether its compression passes."""
    return measure_texts(read_table(spark, location, "documents"), compression.compression_verdict())


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Log-probabilities of every document, learned from four fifths of them."""
    docs = read_table(spark, location, "documents")
    held_out = id_share(F.col("doc_id"), 5) == 1
    return (recurrent_lm.score_documents(docs, docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(read_table(spark, location, "documents"), bpe.load_automaton(tokenizer_file()))
    return coded.select("doc_id", "n_tokens", bpe.digest(F.col("ids")).alias("ids_sha256"),
                        bpe.digest(F.col("decoded")).alias("decoded_sha256"))


def span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind of the spans that a fixed format matched, their digest, and all spans as text."""
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    by_format = F.filter("spans", lambda s: s["by_format"])

    def count(kind: str) -> Column:
        return F.size(F.filter(by_format, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, kinds), F.sha2(written(by_format), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Credentials in every document."""
    return span_report(secrets.find_secrets(read_table(spark, location, "documents")), tuple(secrets.FORMATS))


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document."""
    found = measure_texts(read_table(spark, location, "documents"), personal_data.personal_data_finder())
    return span_report(found, personal_data.KINDS)


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark, and of which items."""
    found = decontamination.contamination(
        read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
    return found.select(F.col("doc.id").alias("doc_id"), "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def labelled_texts(docs: DataFrame, labels: DataFrame, label_col: str, most_rows: int) -> DataFrame:
    """Texts with their label for at most ``most_rows`` of the labelled ids."""
    sample = bounded_sample(agreed_labels(labels, label_col), "doc_id", most_rows)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def toxicity_scores(spark: SparkSession, location: str, most_labelled: int = 20_000) -> DataFrame:
    """The toxicity of every document, learned from labels of two thirds of the ids."""
    docs, held_out = read_table(spark, location, "documents"), id_share(F.col("doc_id"), 3) == 1
    labels = read_table(spark, location, "labels").where(~held_out)
    training = reliable_checkpoint(labelled_texts(docs, labels, "toxic", most_labelled))
    score = toxicity.weight_function(spark, toxicity.fit_lexicon(training))
    return measure_texts(docs, score).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def fitted_quality_model(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> quality.QualityModel:
    """Fit on documents labelled good and on unlabelled web text, at most ``most_rows`` of each.

    Labels of a fifth of the ids are held out. The labelled ids were drawn from
    the same web text, so their share of good ones estimates the class prior.
    """
    in_training = id_share(F.col("doc_id"), 5) != 0
    known = agreed_labels(labels.where(in_training), "quality")
    share = known.agg(F.avg("quality")).first()[0]
    trusted = labelled_texts(docs, known.where("quality = 1"), "quality", most_rows)
    web = bounded_sample(docs.where(in_training).select("doc_id"), "doc_id", most_rows).distinct()
    unlabelled = docs.select("doc_id", "text").join(F.broadcast(web), "doc_id", "left_semi")
    return quality.fit_quality(trusted, unlabelled, 0.5 if share is None else share)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """The quality of every document."""
    docs = read_table(spark, location, "documents")
    score = quality.quality_score(spark, fitted_quality_model(docs, read_table(spark, location, "labels")))
    return measure_texts(docs, score).select(
        "doc_id", (id_share(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def word_spelling_variants(spark: SparkSession, location: str) -> DataFrame:
    """The words of the documents, each with the more frequent spelling that it is a variant of."""
    words = spelling_variants.corpus_words(read_table(spark, location, "documents"))
    return spelling_variants.spelling_variants(reliable_checkpoint(words))


def repeated_passage_removal(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document repeats other text, a digest of what is left of it, and the text that is left.

    A passage may end inside a character; what is left of one reads U+FFFD in the text.
    """
    cut = repeated_passages.without_repeated_passages(read_table(spark, location, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"), F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The phrases of each language whose words most prefer each other's company."""
    return collocations.collocations(read_table(spark, location, "documents"))
