"""Web archives, clusters and whitening against plain versions, on rows made up here with NULLs, ties and repeats."""

from __future__ import annotations

import base64
import gzip
import hashlib
from fractions import Fraction

import numpy as np
import pytest

from tierhouse.llm import centroids, warc, whitening
from tierhouse.llm.tables import open_store

PAGES = "page_id long, url string, html string, payload string, digest string"


def sha1(text: str) -> str:
    return base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages():
    """Pages made up for the test; ``payload`` and ``digest`` clash with names that the writer uses itself."""
    texts = ["<p>a", "<p>b", "<p>a", None, "", "<p>a\r\n\r\nWARC/1.1\r\n", "Été 中文", "x" * 3_000_000, "<p>b", "<p>a"]
    urls = ["http://a.org/?q=1", None, "no url", "http://[x", "http://b.org/ü b\r\nHost: c", *["http://a.org/"] * 5]
    rows = [(i + 1, u, t, "p", "d") for i, (u, t) in enumerate(zip(urls, texts))]
    return [*reversed(rows), (None, None, "<p>b", None, None), (None, None, "alone", None, None)]


@pytest.fixture(scope="module")
def folder(spark, pages, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("archives"))
    spark.createDataFrame(pages, PAGES).repartition(4).write.parquet(f"{root}/pages.parquet")
    return root


def test_pages_come_back_from_their_archives(spark, folder, pages):
    found = {r.page_id: r for r in warc.archived_pages(spark, folder).where("page_id is not null").collect()}
    firsts = {}
    for page_id, _, html, *_ in sorted(p for p in pages if p[0]):
        first = firsts.setdefault(html or "", page_id)
        row = found.pop(page_id)
        assert (row.payload_bytes, row.payload_digest) == (len((html or "").encode()), sha1(html or ""))
        assert (row.record_type, row.refers_to) == (("response", None) if first == page_id else ("revisit", first))
    assert not found


def test_pages_without_an_id_are_archived_too(spark, folder):
    found = warc.archived_pages(spark, folder).where("page_id is null").collect()
    assert sorted((r.record_type, r.refers_to, r.payload_bytes) for r in found) == [("response", None, 5), ("revisit", 2, 4)]


def test_small_payloads_are_stored_each_time_and_files_roll_over(spark, folder, pages, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 1)
    files = warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{tmp_path}/out", least=5)
    assert files.count() >= len(pages) - 4
    records = warc.read_records(files).where("record_type in ('response', 'revisit')").collect()
    assert len(records) == len(pages) and {r.record_type for r in records} == {"response"}
    assert sorted(bytes(r.payload) for r in records) == sorted((p[2] or "").encode() for p in pages)


def test_every_record_can_be_read_by_itself(spark, folder):
    file = warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{folder}/members").first().file
    store, path = open_store(file)
    data = store.open_input_file(path).read()
    starts = [i for i in range(len(data)) if data[i : i + 4] == b"\x1f\x8b\x08\x00"]
    assert gzip.decompress(data[starts[-1] :]).startswith(b"WARC/1.1\r\nWARC-Type: metadata")


def test_a_cut_file_fails(spark, tmp_path):
    block = gzip.decompress(warc.record("resource", "1", "text/plain", b"0123456789", {}))
    (tmp_path / "cut.warc").write_bytes(block[:-8])
    with pytest.raises(Exception, match="ends after"):
        warc.read_records(spark.createDataFrame([(f"{tmp_path}/cut.warc",)], "file string")).collect()


def test_records_are_assembled_over_links_in_any_direction(spark):
    # Made-up records: 1 is asked for by 2, 2 is named by 1 and described by 3; 6 has no response; 7 and 8 share 9.
    links = [("1", "response", ["2"]), ("2", "request", []), ("3", "metadata", ["2"]), ("4", "resource", []), ("5", "warcinfo", []),
             ("6", "request", ["missing"]), ("7", "response", []), ("8", "revisit", []), ("9", "request", ["7", "8"])]
    records = spark.createDataFrame(links, "record_id string, record_type string, concurrent_to array<string>")
    ids = lambda rows: [r.record_id for r in rows or []]
    found = warc.assemble_captures(records).collect()
    assert sorted((r.captured.record_id if r.captured else "", ids(r.requests), ids(r.metadata)) for r in found) == [
        ("", ["6"], []), ("1", ["2"], ["3"]), ("4", [], []), ("7", ["9"], []), ("8", ["9"], []),
    ]


def plain_clusters(ids, vectors, k, rounds):
    draw = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    middles = [vectors[i] for i in draw[:k]]
    place = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, m)), i) for i, m in enumerate(middles))
    for _ in range(rounds):
        owner = [place(v)[1] for v in vectors]
        for i in set(owner):
            own = [v for v, o in zip(vectors, owner) if o == i]
            middles[i] = [sum(x) // len(own) for x in zip(*own)]
    return [place(v) for v in vectors], middles


@pytest.mark.parametrize("n", [1, 5, 120])
def test_clusters_equal_plain_ones(spark, n):
    vectors = np.random.default_rng(n).integers(-4, 5, (n, 3)).tolist()  # few values, so many ties
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>").repartition(3)
    found, middles = centroids.cluster_vectors(table, clusters=7, rounds=3)
    expected, expected_middles = plain_clusters(range(n), vectors, 7, 3)
    assert [(r.distance, r.cluster) for r in found.orderBy("vec_id").collect()] == expected
    assert middles == expected_middles


def vectors_with_odd_rows():
    draw = np.random.default_rng(4).normal(size=(300, 64)) * np.linspace(0.05, 0.4, 64)
    rows = [(i, v.tolist()) for i, v in enumerate(draw)]
    nan, inf = float("nan"), float("inf")
    rows += [(1000, rows[0][1]), (0, rows[0][1]), (1001, None), (1002, [None] * 64), (1003, [nan] * 64), (1004, [inf] * 64)]
    return rows


@pytest.fixture(scope="module")
def embeddings(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("vectors"))
    table = spark.createDataFrame(vectors_with_odd_rows(), "vec_id long, embedding array<float>")
    table.selectExpr("*", "'x' vector", "'y' cluster", "'z' places").repartition(3).write.parquet(f"{root}/embeddings.parquet")
    return root


def test_embedding_clusters_report_their_tightness(spark, embeddings):
    rows = [(i, np.floor(np.float32(v).astype(float) * 64).astype(int).tolist()) for i, v in vectors_with_odd_rows()[:302]]
    places, middles = plain_clusters(*zip(*rows), 16, 3)
    total = sum(d for d, _ in places)
    expected = []
    for (i, _), (distance, cluster) in zip(rows, places):
        digest = hashlib.sha256(",".join(map(str, middles[cluster])).encode()).hexdigest()
        expected.append((i, cluster, distance, sum(d for d, c in places if c == cluster), total, digest))
    assert sorted(map(tuple, centroids.embedding_clusters(spark, embeddings).collect())) == sorted(expected)


def test_whitened_embeddings_equal_a_plain_decomposition(spark, embeddings):
    found = whitening.whitened_embeddings(spark, embeddings).collect()
    rows = {i: np.floor(np.float32(v).astype(float) * 64).astype(int) + 1_000_000 for i, v in vectors_with_odd_rows()[:302]}
    fit = np.array(list({tuple(v.tolist()) for v in rows.values()}))
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T - fit.mean(0)[:, None], bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 302 * 16 and {r.n for r in found} == {n} == {300}
    signs = {}
    for r in found:
        gap = rows[r.vec_id] * n - sums
        expected = gap / n @ axes[:, r.component - 1] / np.sqrt(values[r.component - 1])
        signs.setdefault(r.component, np.sign(expected * r.whitened))
        assert r.whitened == pytest.approx(signs[r.component] * expected, abs=1e-8)
        assert r.deviation == (gap.astype(object) ** 2).sum()
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
    assert {r.identity_error for r in found} == {found[0].identity_error} and found[0].identity_error < 1e-9


@pytest.mark.parametrize("scale", [1, 2**27])
def test_covariances_are_exact(spark, scale):
    vectors = (np.random.default_rng(1).integers(-9, 10, (50, 4)) * scale + 7).tolist()
    n, _, _, found = whitening.covariances(spark.createDataFrame([(v,) for v in vectors], "vector array<long>").repartition(3))
    means = [Fraction(sum(c), 50) for c in zip(*vectors)]
    for a in range(4):
        for b in range(4):
            assert found[a, b] == float(sum((v[a] - means[a]) * (v[b] - means[b]) for v in vectors) / 50)


@pytest.mark.parametrize("vectors", [[[3, 5]], [[1, 2], [1, 4]], [[], [2]], [[]]])
def test_dimensions_without_variance_whiten_to_zero(spark, vectors):
    fit = spark.createDataFrame([(v,) for v in vectors], "vector array<long>")
    model = whitening.fit_whitening(fit)
    places = fit.select(whitening.whitened(spark, model, fit.vector)["places"].alias("p")).collect()
    flat = [i for i, v in enumerate(model.variances) if not v]
    assert all(r.p[i] == 0 for r in places for i in flat)
    assert whitening.identity_error(fit, model) < 1e-9


@pytest.mark.parametrize("job", [warc.archived_pages, centroids.embedding_clusters, whitening.whitened_embeddings])
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert job(spark, str(tmp_path)).collect() == []
