"""The digest columns of the corpus jobs against plain versions over whole tables."""

import hashlib
import os

import pyarrow.parquet as pq
import pytest

from bazaar.llm import jobs
from bazaar.llm.tokens import load_encoding, tokenizer_folder
from tests.llm.test_clusters import plain_clusters
from tests.llm.test_line_copies import plain_result


def sha256(data) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def source():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def rows(source, table):
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def test_encoded_documents(spark, source):
    library = load_encoding(tokenizer_folder(), "byte_bpe_multi_50k")
    expected = set()
    for row in rows(source, "documents"):
        ids = library.encode_ordinary(row["text"] or "")
        expected.add((row["doc_id"], len(ids), sha256(",".join(map(str, ids))), sha256(row["text"] or "")))
    assert {tuple(r) for r in jobs.encoded_documents(spark, source).collect()} == expected


def test_embedding_clusters(spark, source):
    vectors = {row["vec_id"]: row["embedding"] for row in rows(source, "embeddings")}
    nearest, centroids = plain_clusters(vectors, 8, 10)
    sums = [sum(distance for distance, at in nearest.values() if at == one) for one in range(8)]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    assert {tuple(r) for r in jobs.embedding_clusters(spark, source).collect()} == {
        (key, at, distance, sums[at], sum(sums), digests[at]) for key, (distance, at) in nearest.items()}


def test_repeated_lines(spark, source):
    expected = plain_result([(row["doc_id"], row["text"]) for row in rows(source, "documents")])
    assert {r.doc_id: tuple(r)[1:] for r in jobs.repeated_lines(spark, source).collect()} == {
        key: (lines, dropped, sha256(kept)) for key, (lines, dropped, kept) in expected.items()}
