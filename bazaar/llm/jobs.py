"""Corpus jobs over a folder of tables: ``job(spark, source_dir) -> DataFrame``.

The folder holds ``documents``, ``pages``, ``benchmark`` and ``embeddings`` as
``<table>.parquet``.  Every job reads its whole table.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.benchmark_leaks import find_leaks
from bazaar.llm.byte_pairs import encode_documents
from bazaar.llm.clusters import cluster_vectors
from bazaar.llm.languages import fit_languages, identify_languages
from bazaar.llm.line_copies import drop_repeated_lines
from bazaar.llm.near_copies import near_copy_groups
from bazaar.llm.neighbours import nearest_neighbours
from bazaar.llm.packing import pack_documents
from bazaar.llm.personal_data import BASE_KINDS, find_personal_data
from bazaar.llm.sharding import assign_shards
from bazaar.llm.token_totals import apply_changes
from bazaar.llm.url_rules import RULE_SCHEMA, judge_urls
from bazaar.settings import new_work_dir
from bazaar.sources.store import TableStore

# Crawl rules: host, start of the path, verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SHARDS = [f"shard-{number:03d}" for number in range(64)]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data per document: counts and places by kind, with a digest of the rule-based spans."""
    found = find_personal_data(table(spark, source_dir, "documents").select("doc_id", "text"))
    spans = F.col("personal_data")

    def listed(of: F.Column) -> F.Column:
        return F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> F.Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    base = of_kinds(*BASE_KINDS)
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(spans).alias("spans"))


def held_out() -> F.Column:
    """A quarter of the documents, which the language model never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document, with its score and whether it is accepted."""
    docs = table(spark, source_dir, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crawl verdict of every page by its url."""
    pages = table(spark, source_dir, "pages").select("page_id", "url")
    return judge_urls(pages, spark.createDataFrame(URL_RULES, RULE_SCHEMA)).drop("url")


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    groups = near_copy_groups(table(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def corpus_token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and tokens of the corpus by source, language and tokenizer, as a new store's first batch."""
    store = TableStore(spark, new_work_dir(spark, "token_totals"))
    return apply_changes(store, "documents", "byte_bpe_50k", inserted=table(spark, source_dir, "documents"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and dropped lines of every document, with a digest of the text that stays."""
    docs = drop_repeated_lines(table(spark, source_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest_neighbours(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1,024 tokens."""
    return pack_documents(table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain benchmark items, reworded ones included."""
    return find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard of every document among 64, by its id."""
    return assign_shards(table(spark, source_dir, "documents").select("doc_id"), "doc_id", SHARDS)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document under a vocabulary for many languages, with digests of its ids and of their decoding."""
    docs = encode_documents(table(spark, source_dir, "documents").select("doc_id", "text"), "byte_bpe_multi_50k")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                       F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster of every vector among eight, with the sums of squared distances and a digest of the final centroid."""
    found = cluster_vectors(table(spark, source_dir, "embeddings"))
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in found.centroids]
    rows = [(at, inertia, sum(found.inertia), digest) for at, (inertia, digest) in enumerate(zip(found.inertia, digests))]
    totals = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.members.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
