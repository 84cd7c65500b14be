"""The corpus operators applied to whole tables of a table folder.

Each function takes (spark, folder) and returns one row per document, page or
result, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import bpe, exact_dedup, fuzzy_lines, minhash, mixing, ranked_search, repeats, similar_sets, site_style, topk, toxicity, url_rules, vector_codes
from leadflow.llm.common import read, stored, text_or_empty

SITE_RULES = [url_rules.site_rule("block", "net/"), url_rules.site_rule("allow", "example.net/en/"),
              url_rules.site_rule("block", "example.com/de/"), url_rules.site_rule("allow", "org/fr/")]


def held_out():
    """Whether a document's label is kept for judging the scores and never learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def learned_toxicity(spark: SparkSession, sf_dir: str) -> toxicity.Lexicon:
    """The lexicon learned from the labelled documents that are not held out."""
    labels = read(spark, sf_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.train(read(spark, sf_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_texts(docs, learned_toxicity(spark, sf_dir))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again; counts and digests of both."""
    tables = bpe.vocabulary()
    encoded = bpe.encode_texts(read(spark, sf_dir, "documents").select("doc_id", "text"), tables)
    decoded = bpe.decode_ids(encoded.drop("text"), tables)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which of the documents with exactly its text stays."""
    docs = read(spark, sf_dir, "documents").withColumn("text_sha256", F.sha2(text_or_empty("text"), 256))
    return exact_dedup.exact_duplicates(docs, carry=("text_sha256",))


def judge_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every page by its address: site rules first, then unwanted words."""
    rules = SITE_RULES + [url_rules.word_rule("block", w) for w in url_rules.UNWANTED_WORDS]
    judged = url_rules.filter_urls(read(spark, sf_dir, "pages").select("page_id", "url"), rules)
    site = F.col("kind") == "site"
    return judged.select("page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict",
                         F.when(~site, F.col("rule")).alias("word_rule"))


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often a mix with source weights 1, 2, 3, ... takes each document."""
    return mixing.mix_sources(read(spark, sf_dir, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "cut_words", "taken")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = site_style.main_text(read(spark, sf_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 largest inner products for every twentieth vector, in steps of 1/64 per component."""
    rows = read(spark, sf_dir, "embeddings").where(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return topk.top_k(rows.select("vec_id", whole.alias("vector")), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document its class of near copies and whether it is the one that stays."""
    return minhash.near_duplicates(read(spark, sf_dir, "documents"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats or nearly repeats."""
    return fuzzy_lines.dedup_lines(read(spark, sf_dir, "documents").select("doc_id", "text"))


def repeated_strings_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier."""
    left = repeats.remove_repeats(read(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    found = ranked_search.search(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.withColumnRenamed("query_id", "item_id")


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four-byte codes of all vectors, with the error of each vector and of each label."""
    coded = stored(vector_codes.encode_vectors(read(spark, sf_dir, "embeddings")), "vector-codes")
    per_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", "codebooks_sha256")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document the group it belongs to by nearly equal word shingles."""
    return similar_sets.similar_components(read(spark, sf_dir, "documents"))
