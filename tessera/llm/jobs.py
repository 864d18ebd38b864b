"""Corpus jobs over the tables of a data folder, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import collocations, decontamination, language_id, mixing, order_minhash, packing, repeats, secrets, shard_table, simhash_groups, token_files, toxicity
from tessera.sources.tables import read_table

#: Weights that the sources take in turn, in the order of their names.
MIX_WEIGHTS = (5, 2, 1)
#: Documents of fewer words are taken less often than the others of their source.
FULL_WEIGHT_WORDS = 100
#: Labels in the order in which the toxicity chain predicts them: good quality, then toxicity.
TOXICITY_CHAIN = ("quality", "toxic")
#: Vocabulary file in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 2
SHARDS = [f"shard-{n:03d}" for n in range(64)]


def _mixed(docs: DataFrame) -> DataFrame:
    return mixing.mix(docs, MIX_WEIGHTS, doc_weight=mixing.length_weight(F.col("text"), FULL_WEIGHT_WORDS))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return _mixed(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies"
    )


def place_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document: ``doc_id, slot, shard``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_table.place(docs, "doc_id", SHARDS, spread_nulls_by=["text"]).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id in its group of near duplicates."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    prints = simhash_groups.fingerprints(docs)
    return prints.join(simhash_groups.group(prints), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def token_files_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token files, read back: position, length and checksum of each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return write_token_files(docs)


def write_token_files(docs: DataFrame) -> DataFrame:
    """Token files of ``docs``, read back as ``doc_id, start, n_tokens, ids_crc32``."""
    tokenizer = token_files.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    written = token_files.read(token_files.write(docs, tokenizer, END_ID))
    return written.select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    tokenizer = token_files.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    pieces = packing.pack(packing.encode(docs, tokenizer, END_ID))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents").select("text", "lang"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with whether it is toxic and the chain's probabilities."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chain = toxicity.fit(docs, read_table(spark, data_dir, "labels"), TOXICITY_CHAIN)
    return chain.score(docs).select(
        "doc_id", toxicity.rejected().alias("toxic"), F.col("toxicity.toxic").alias("toxic_probability"), F.col("toxicity.quality").alias("quality_probability")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and the spans found."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find(docs, secrets.train(docs))
    counts = [secrets.count(F.col("base"), kind).alias(f"n_{kind}") for kind, *_ in secrets.PATTERNS]
    every = F.sort_array(F.concat("base", "added"))
    return found.select("doc_id", *counts, F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"), secrets.listed(every).alias("spans"))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it that ends with the next document's start."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", order_minhash.fingerprint(F.col("text")))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    paired = order_minhash.with_next(docs, ["text", "fingerprint"], parts)
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next.text", F.lit(1), half))
    paired = paired.select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", F.col("next.fingerprint").alias("next"))
    paired = paired.withColumn("edited_fingerprint", order_minhash.fingerprint(F.col("edited")))
    return paired.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        order_minhash.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        order_minhash.likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item, the place and the similarity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.matches(docs, read_table(spark, data_dir, "benchmark")).drop("text_hash")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by models that never see a quarter of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    models = language_id.fit(docs.where(~held_out))
    return language_id.predict(docs, models).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score", "accepted")


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the toxicity chain lets pass."""
    chain = toxicity.fit(docs, read_table(spark, data_dir, "labels"), TOXICITY_CHAIN)
    return chain.score(docs, out="__toxicity").where(~toxicity.rejected("__toxicity")).drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return simhash_groups.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that contain no benchmark item."""
    return decontamination.drop_matching(docs, read_table(spark, data_dir, "benchmark"))


def take_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: every document as often as its source's target takes it."""
    return mixing.repeat_rows(_mixed(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of the documents, read back."""
    return write_token_files(docs)
