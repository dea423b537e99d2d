"""Standard runs of the corpus operators over a folder of tables.

Each function takes ``(spark, base)``, reads whole tables, and returns one row
per document or finding.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tyrebook.llm import (
    decontamination, jaccard, languages, lines, packing, phrases, quality, search, simhash, substrings, token_files, toxicity)
from tyrebook.llm.storage import new_folder

#: Closes every document in token files and sequences.
END_ID = 2


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """One document in five is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups: fingerprints of 4-word shingles that differ in at most 4 bits."""
    found = simhash.near_duplicates(_table(spark, base, "documents"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Writes the corpus as token files and reads every document's place and checksum back."""
    folder = token_files.write_token_files(_table(spark, base, "documents"), new_folder(spark, "tokens"),
                                           tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(spark, folder)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = _table(spark, base, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, base, "labels").where(~held_out()))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts and the verdict of the quality rules for every document."""
    found = quality.judge(_table(spark, base, "documents"), ["doc_id"])
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return found.select("row.doc_id", *[F.col(f"counts.{n}") for n in names], "base_failed", "kept")


def repeated_line_places(spark: SparkSession, base: str) -> DataFrame:
    """Every line that repeats an earlier one, by document and place."""
    return lines.repeated_lines(_table(spark, base, "documents"))


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and the alignment score."""
    return decontamination.contaminated(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.packed_pieces(packing.pack_documents(
        _table(spark, base, "documents"), tokenizer_file("word_bpe_49k.json"), END_ID))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = _table(spark, base, "documents")
    found = languages.predict_languages(docs, languages.fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def repeated_passages_removed(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages that an earlier one has."""
    found = substrings.remove_repeated_passages(_table(spark, base, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best by their words."""
    return search.SearchIndex(_table(spark, base, "documents")).search(_table(spark, base, "benchmark"), 50)


def similar_document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 90 percent of their 3-word shingles."""
    return jaccard.similar_sets(_table(spark, base, "documents"), words=3, percent=90)


def phrase_collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of 2 or 3 words that hold together most in each language."""
    return phrases.collocations(_table(spark, base, "documents"), longest=3, threshold=10, covered=50, best=2000)
