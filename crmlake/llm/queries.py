"""The operators applied to a folder of tables: one function of (spark, folder) each.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
Parquet.  Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmlake.llm import language, licenses, line_dedup, line_rules, mixing, packing, quality, simhash, token_counts, url_rules, vectors, vocab

#: Hosts with a path prefix, and what happens to the pages below them.
URL_RULES = (
    url_rules.UrlRule("net", "/", "block"),
    url_rules.UrlRule("example.net", "/en/", "allow"),
    url_rules.UrlRule("example.com", "/de/", "block"),
    url_rules.UrlRule("org", "/fr/", "allow"),
)
#: Weights of the sources in order of their names, over and over.
SOURCE_WEIGHTS = (5, 2, 1)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _share(key: Column, parts: int) -> Column:
    """One of ``parts`` equal shares of all documents, chosen by their id."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts))


def _held_out(key: Column) -> Column:
    """A third of all documents, whose labels no quality model learns from."""
    return _share(key, 3) == 1


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    judged = url_rules.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def train_on_labels(spark: SparkSession, docs: DataFrame, folder: str) -> quality.QualityModel:
    labels = _table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    return quality.train_quality(docs, labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, with a third of the labels held out for measuring it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    score = quality.quality_scores(docs, train_on_labels(spark, docs, folder))
    return docs.select("doc_id", F.coalesce(_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with their close neighbours counted and the groups that these form."""
    return vectors.near_vectors(_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), vocab.tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "text")
    mix = mixing.mix_sources(docs, source_weight)
    taken = F.aggregate("takes", F.lit(0).cast("long"), lambda total, take: total + take["words"])
    return mix.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def source_weight(number: int) -> float:
    return SOURCE_WEIGHTS[number % len(SOURCE_WEIGHTS)]


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The size of every document in bytes and tokens."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.token_counts(docs, vocab.tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document.

    A document fails outright with fewer than 50 words or with over half of
    its words in repeated three-word runs.
    """
    ruled = line_rules.clean_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return ruled.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("lines_pass")).alias("kept"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices found in every document."""
    found = licenses.scan_licenses(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return line_dedup.dedup_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by its text alone, with a quarter of the known languages held out for measuring it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_share(F.col("doc_id"), 4) == 2, F.lit(False))
    model = language.learn_languages(docs.where(~held_out))
    found = language.predict_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")
