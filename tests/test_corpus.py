import os
import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from wafscope import schemas
from wafscope.operators import corpus_labels, sampling
from wafscope.plans import jobs
from wafscope.sources import corpus, payloads, request_files

FILES = "path string, content string"


def test_ingest_quarantines_bad_files(spark):
    # Made-up corpus files, several deliberately broken.
    files = spark.createDataFrame([
        ("Legitimate/good.json", '[{"method": "GET", "url": "/a\\u0000", "headers": {"Host": "h", "X": "\\ud83d\\ude00"}, "data": null, "extra": 1},'
                                 ' {"method": "get", "url": "/b", "headers": null, "data": "d"}]'),
        ("Legitimate/old/nested.json", '[{"method": "GET", "url": "/n", "headers": {}, "data": ""}]'),
        ("Legitimate/_under.json", '[{"method": "GET", "url": "/u"}]'),
        ("Legitimate/empty.json", "[]"),
        ("Legitimate/cut.json", '[{"method": "GET", "url": "/a"'),
        ("Legitimate/object.json", '{"requests": [{"method": "GET", "url": "/a"}]}'),
        ("Legitimate/nourl.json", '[{"method": "GET", "headers": {}}]'),
        ("Legitimate/numbers.json", '[{"method": 1, "url": "/a"}]'),
        ("Legitimate/badheaders.json", '[{"method": "GET", "url": "/a", "headers": [1]}]'),
        ("Legitimate/notes.txt", "not a corpus file"),
        ("Legitimate/upper.JSON", "[]"),
    ], FILES)
    classified = corpus.classify_files(files)
    reqs = {(r.source_file, r.source_pos): r for r in corpus.requests_from_files(classified).collect()}
    assert set(reqs) == {("Legitimate/good.json", 0), ("Legitimate/good.json", 1),
                         ("Legitimate/old/nested.json", 0), ("Legitimate/_under.json", 0)}
    good = reqs[("Legitimate/good.json", 0)]
    assert good.url == "/a\x00" and good.headers == {"Host": "h", "X": "😀"} and good.data is None
    assert good.test_name == "good" and good.dataset_type == "Legitimate"
    assert reqs[("Legitimate/old/nested.json", 0)].dataset_type == "old"
    assert reqs[("Legitimate/good.json", 1)].method == "get"
    bad = {r.path: r.reason for r in corpus.quarantine_from_files(classified).collect()}
    assert bad == {"Legitimate/cut.json": corpus.REASON_INVALID_JSON,
                   "Legitimate/object.json": corpus.REASON_NOT_ARRAY,
                   "Legitimate/nourl.json": corpus.REASON_BAD_ELEMENT,
                   "Legitimate/numbers.json": corpus.REASON_BAD_ELEMENT,
                   "Legitimate/badheaders.json": corpus.REASON_BAD_ELEMENT}


def test_the_last_of_repeated_keys_is_checked_and_kept(spark, scratch):
    request = '{"method": "GET", "url": "/a", "url": %s}'
    small = spark.createDataFrame([("Legitimate/last.json", f"[{request % '"/b"'}]"),
                                   ("Legitimate/number.json", f"[{request % '"/b"'}, {request % 5}]"),
                                   ("Legitimate/none.json", "[]")], FILES)
    corpus.write_parsed(corpus.classify_files(small), scratch + "/parsed")
    assert [(r.source_file, r.url) for r in corpus.read_parsed(spark, scratch + "/parsed").collect()] == [
        ("Legitimate/last.json", "/b")]
    bad = corpus.read_quarantine(spark, scratch + "/parsed").select("path", "reason", F.length("content") > 0).collect()
    assert list(map(tuple, bad)) == [("Legitimate/number.json", corpus.REASON_BAD_ELEMENT, True)]


def test_a_repeated_header_keeps_its_last_value(spark):
    headers = '{"A": "1", "B": "2", "A": "3", "a": "4"}'
    files = spark.createDataFrame([("Legitimate/x.json", f'[{{"method": "GET", "url": "/", "headers": {headers}}}]')], FILES)
    found = corpus.requests_from_files(corpus.classify_files(files)).select(F.map_entries("headers").alias("h")).first().h
    assert [tuple(entry) for entry in found] == [("A", "3"), ("B", "2"), ("a", "4")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_round_trip(spark, scratch, folder):
    reqs = spark.read.parquet(f"{data_dir(folder)}/corpus_requests.parquet")
    files = corpus.export_files(reqs)
    request_files.write_corpus(reqs, scratch + "/out")
    back = corpus.requests_from_files(corpus.classify_files(corpus.read_corpus_folder(spark, scratch + "/out")))
    # Expected: distinct requests renumbered 0..n-1 per file in source_pos order.
    from pyspark.sql import Window
    w = Window.partitionBy("source_file").orderBy("source_pos")
    want = (reqs.dropDuplicates(["source_file", "source_pos"])
            .withColumn("source_pos", (F.row_number().over(w) - 1).cast("bigint")))
    cols = ["source_file", "source_pos", "method", "url", "headers", "data"]
    norm = lambda df: sorted((r.source_file, r.source_pos, r.method, r.url,
                              None if r.headers is None else tuple(r.headers.items()), r.data)
                             for r in df.select(*cols).collect())
    assert norm(back) == norm(want)
    counts = {r.source_file: r.n_requests for r in files.collect()}
    assert sum(counts.values()) == want.count()


def test_payload_requests_gets_before_posts(spark):
    df = spark.createDataFrame([("xss", 1, "a b+c"), ("xss", 2, ""), ("xss", 3, "é"), ("sqli", 7, "*~/")],
                               "family string, line_no bigint, payload string")
    out = payloads.payload_requests(df).withColumn("keys", F.map_keys("headers"))
    rows = {(r.source_file, r.source_pos): r for r in out.collect()}
    assert rows[("Malicious/xss.json", 0)].url == "/?p=a%20b%2Bc"
    assert rows[("Malicious/xss.json", 1)].url == "/?p="
    assert rows[("Malicious/xss.json", 3)].method == "POST" and rows[("Malicious/xss.json", 3)].data == "p=a%20b%2Bc"
    assert rows[("Malicious/xss.json", 5)].data == "p=%C3%A9"
    assert rows[("Malicious/xss.json", 4)].keys == ["User-Agent", "Content-Type", "Connection"]
    assert rows[("Malicious/xss.json", 0)].keys == ["User-Agent", "Connection"]
    assert rows[("Malicious/sqli.json", 0)].url == "/?p=%2A~/" and rows[("Malicious/sqli.json", 1)].url == "/"
    assert len(rows) == 8


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.test_labels, corpus_labels.TEST_LABELS_SQL),
                                     (jobs.unmapped_tests, corpus_labels.UNMAPPED_TESTS_SQL),
                                     (jobs.manifest_reconciliation, corpus_labels.MANIFEST_RECONCILIATION_SQL)],
                         ids=["test_labels", "unmapped_tests", "manifest_reconciliation"])
def test_labels_match_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same_rows(job(spark, root), root, sql)


def test_manifest_reconciliation_covers_both_sides(spark):
    root = data_dir("sf0.001")
    rec = {r.test_name: r for r in jobs.manifest_reconciliation(spark, root).collect()}
    manifest = {r.test_name for r in jobs.manifest_parse(spark, root).collect()}
    legit = {r.test_name for r in jobs.test_labels(spark, root).collect() if r.dataset_type == "Legitimate"}
    assert set(rec) == manifest | legit
    assert all(rec[t].corpus_count == 0 for t in manifest - legit)


@pytest.mark.parametrize("n,k", [(1, 1), (10, 2), (30, 4), (50, 8), (70, 10), (100, 15)])
def test_sample_size(spark, n, k):
    assert spark.range(1).select(sampling.sample_size(F.lit(n), 0.15)).first()[0] == k


def test_fast_sample_exact_size_and_reproducible(spark):
    reqs = spark.read.parquet(f"{data_dir('sf0.01')}/corpus_requests.parquet")
    a = sampling.fast_sample(reqs)
    b = sampling.fast_sample(reqs.repartition(7, "source_pos").orderBy(F.rand(3)))
    rows_a = sorted(tuple(r) for r in a.collect())
    assert [r[:2] for r in rows_a] == sorted(tuple(r)[:2] for r in b.collect())
    sizes = {r.source_file: r.n for r in reqs.select("source_file", "source_pos").distinct()
             .groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    kept = {}
    for sf, sp, tid in rows_a:
        kept.setdefault(sf, []).append(tid)
    for sf, n in sizes.items():
        k = max(1, round(n * 0.15))
        assert sorted(kept[sf]) == list(range(1, k + 1)), sf


def test_fast_sample_splits_large_files_into_buckets(spark, monkeypatch):
    monkeypatch.setattr(sampling, "BUCKET_ROWS", 7)
    reqs = spark.range(0, 500).select(F.lit("Legitimate/big.json").alias("source_file"),
                                      F.col("id").alias("source_pos"))
    small = sampling.fast_sample(reqs)
    monkeypatch.setattr(sampling, "BUCKET_ROWS", 100_000)
    big = sampling.fast_sample(reqs)
    assert sorted(tuple(r) for r in small.collect()) == sorted(tuple(r) for r in big.collect())
    assert small.count() == 75


def test_fast_sample_exact_matches_python_shuffle(spark):
    reqs = spark.read.parquet(f"{data_dir('sf0.01')}/corpus_requests.parquet")
    got = {(r.source_file, r.source_pos): r.test_id for r in sampling.fast_sample_exact(reqs).collect()}
    files = {}
    for r in reqs.select("source_file", "source_pos").distinct().collect():
        files.setdefault(r.source_file, []).append(r.source_pos)
    want = {}
    for sf, positions in files.items():
        data = sorted(positions)
        rng = random.Random(42)
        rng.shuffle(data)
        for i, sp in enumerate(data[:max(1, round(len(data) * 0.15))]):
            want[(sf, sp)] = i + 1
    assert got == want


def test_read_corpus_folder_matches_the_files_table(spark, scratch):
    import os
    files = spark.read.parquet(f"{data_dir('sf0.01')}/corpus_files.parquet").collect()
    for r in files:
        target = os.path.join(scratch, "corpus", r.path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write(r.content)
    from_storage = corpus.read_corpus_folder(spark, os.path.join(scratch, "corpus"))
    got = {(r.path, r.content) for r in from_storage.collect()}
    want = {(r.path, r.content) for r in files
            if r.path.endswith(".json") and not any(p.startswith("_") for p in r.path.split("/"))}
    assert got == want


def test_read_archives_yields_the_unpacked_rows(spark, scratch):
    import os
    import zipfile
    files = spark.read.parquet(f"{data_dir('sf0.001')}/corpus_files.parquet").collect()
    half = len(files) // 2
    for i, part in enumerate((files[:half], files[half:])):
        with zipfile.ZipFile(os.path.join(scratch, f"corpus-{i}.zip"), "w") as zf:
            for r in part:
                zf.writestr(r.path, r.content)
    members = request_files.read_archives(spark, f"file://{scratch}/*.zip")
    assert members.count() == len(files)
    from_zip = corpus.requests_from_files(corpus.classify_files(members))
    table = spark.read.parquet(f"{data_dir('sf0.001')}/corpus_files.parquet")
    from_table = corpus.requests_from_files(corpus.classify_files(table))
    norm = lambda df: sorted((r.source_file, r.source_pos, r.method, r.url, r.data,
                              None if r.headers is None else tuple(sorted(r.headers.items()))) for r in df.collect())
    assert norm(from_zip) == norm(from_table)


def test_archives_may_hold_members_that_are_not_text(spark, scratch):
    # Made-up members: an image's first bytes, a file in another encoding, and a good one.
    import zipfile
    with zipfile.ZipFile(os.path.join(scratch, "mixed.zip"), "w") as zf:
        zf.writestr("logo.png", b"\x89PNG\xff\xfe")
        zf.writestr("Malicious/old.json", '[{"method": "é"}]'.encode("latin-1"))
        zf.writestr("Malicious/good.json", '[{"method": "GET", "url": "/", "headers": null, "data": null}]')
    files = corpus.classify_files(request_files.read_archives(spark, f"file://{scratch}/*.zip"))
    assert {r.path: r.reason is None for r in files.collect()} == {"Malicious/old.json": False,
                                                                   "Malicious/good.json": True}


def test_members_of_one_archive_are_read_in_parts(spark, scratch, monkeypatch):
    import zipfile
    monkeypatch.setattr(request_files, "MEMBER_BYTES", 1000)
    texts = {f"Legitimate/{i}.json": str(i) * (i * 40) for i in range(30)}
    with zipfile.ZipFile(os.path.join(scratch, "one.zip"), "w", zipfile.ZIP_DEFLATED) as zf:
        zf.mkdir("Legitimate")
        for name, text in texts.items():
            zf.writestr(name, text)
    zipfile.ZipFile(os.path.join(scratch, "empty.zip"), "w").close()
    found = request_files.read_archives(spark, f"file://{scratch}/*.zip").withColumn("part", F.spark_partition_id())
    rows = found.collect()
    assert {r.path: r.content for r in rows} == texts and len(rows) == 30 and len({r.part for r in rows}) > 1


def test_a_failed_export_leaves_no_files(spark, scratch):
    rows = [(name, 0, "GET", "/", None, None) for name in ("Legitimate/a.json", "../outside.json")]
    requests = spark.createDataFrame(rows, schemas.CORPUS_REQUESTS)
    with pytest.raises(Exception, match="not a path below"):
        request_files.write_corpus(requests, f"{scratch}/out")
    assert [names for _, _, names in os.walk(scratch) if names] == []


@pytest.mark.parametrize("job", [jobs.corpus_export, jobs.payload_corpus])
def test_written_files_carry_their_names(spark, scratch, job, monkeypatch):
    monkeypatch.setattr(jobs, "work_folder", lambda *_: f"{scratch}/out")
    want = {r.source_file: r.n for r in job(spark, data_dir("sf0.001")).groupBy("source_file").agg(
        F.count("*").alias("rows"), F.max("n_requests" if job is jobs.corpus_export else "source_pos").alias("n")).collect()}
    found = {os.path.relpath(os.path.join(folder, name), f"{scratch}/out")
             for folder, _, names in os.walk(f"{scratch}/out") for name in names if not name.endswith(".crc")}
    assert found == set(want)
    read = corpus.requests_from_files(corpus.classify_files(corpus.read_corpus_folder(spark, f"{scratch}/out")))
    sizes = {r.source_file: r.n for r in read.groupBy("source_file").agg(F.count("*").alias("n")).collect()}
    assert sizes == {name: n + (job is jobs.payload_corpus) for name, n in want.items()}
