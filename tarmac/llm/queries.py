"""Each operator applied to whole stored tables; one function per job, taking (spark, data_dir)."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import collocations, decontamination, language, manifest, nearest_vectors, near_duplicates, personal_data, quality, repeated_passages, sharding, subword, toxicity, vector_duplicates
from tarmac.llm.texts import held_out
from tarmac.sources.tables import read_table


def vocabulary_file(folder: str | None = None) -> bytes:
    """The SentencePiece vocabulary in ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    lexicon = toxicity.learn_lexicon(docs.filter(~held_out()), read_table(spark, data_dir, "labels", ["doc_id", "toxic"]))
    return toxicity.score_toxicity(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "toxic_terms")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's main language and its share, learning from two thirds of them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    model = language.learn_languages(docs.filter(~held_out()))
    return language.identify_languages(docs.drop("lang"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_shares")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into vocabulary pieces, decode them, and tell whether the text came back."""
    model = vocabulary_file()
    encoded = subword.encode_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), model)
    decoded = subword.decode_pieces(encoded, model)
    return decoded.select("doc_id", "piece_ids", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), F.col("decoded").eqNullSafe(F.col("text")).alias("round_trip"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 85 % of their shingles or more."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]), percent=85)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by content and metadata, learning from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source", "lang", "n_chars"])
    model = quality.learn_quality(docs.filter(~held_out()), read_table(spark, data_dir, "labels", ["doc_id", "quality"]))
    return quality.score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "quality", (F.col("quality") >= 0.5).alias("kept"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data in every document and digest what the strict formats find."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents", ["doc_id", "text"]))

    def joined(spans: Column) -> Column:
        order = F.array(*[F.lit(k) for k in personal_data.KINDS])
        ranked = F.array_sort(F.transform(spans, lambda x: F.struct(x.start.alias("start"), F.array_position(order, x.kind).alias("at"), x.end.alias("end"), x.kind.alias("kind"))))
        return F.array_join(F.transform(ranked, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("strict_spans", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(k) for k in personal_data.KINDS],
        F.sha2(joined(F.col("strict_spans")), 256).alias("base_sha256"), joined(F.concat("strict_spans", "learned_spans")).alias("spans"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the 200-byte passages that occur more than once."""
    return repeated_passages.remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"])).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards with row counts at most one apart."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"), F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"))
    return sharding.shard_rows(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_vectors.nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark passages found in documents, exact or slightly edited."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return found.select("doc_id", F.explode("passages").alias("x")).select("doc_id", "x.*")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document's place in the manifest, and verify a copy in which a fifth of the texts lost their capitals."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "source", "lang", "n_chars", "text"])
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", manifest.record_digest(*fields, "text").alias("digest"), manifest.record_digest(*fields, changed).alias("found"))
    return manifest.merkle_proofs(leaves).select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root", "verified")


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's 2000 strongest phrases."""
    return collocations.collocations(read_table(spark, data_dir, "documents", ["lang", "text"]))


def near_duplicate_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings of one label that point almost the same way."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]), cosine=0.93)
