import os
import re
import string

import pytest

from tests.conftest import data_dir
from wafscope import schemas
from wafscope.plans import jobs
from wafscope.sources import corpus, recordings

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _headers(fields):
    names, values = {}, {}
    for name, value in fields or []:
        if name is not None and value is not None and not name.startswith(":"):
            low = name.translate(LOWER)
            names.setdefault(low, name)
            values.setdefault(low, []).append(value)
    return {names[low]: ("; " if low == "cookie" else ", ").join(values[low]) for low in names}


def _plain(rows):
    """The same corpus from a plain loop over the recordings in their order."""
    files, seen = {}, set()
    for r in sorted(rows, key=lambda r: (r.recording_id, r.entry_no)):
        found = re.match(r"https?://([^/?#]*)([^#]*)", r.url, re.I)
        site = r.site.translate(LOWER)
        if not found or re.sub(r":[0-9]+\Z", "", found[1]).translate(LOWER) != site:
            continue
        path = found[2] if found[2].startswith("/") else "/" + found[2]
        request = (r.method, path, _headers(r.headers), r.body or "")
        key = (site, *request[:2], frozenset(request[2].items()), request[3])
        if key not in seen:
            seen.add(key)
            files.setdefault(f"Legitimate/{site}.json", []).append(request)
    return {(name, at): request for name, requests in files.items() for at, request in enumerate(requests)}


def _found(df):
    rows = df.collect()
    found = {(r.source_file, r.source_pos): (r.method, r.url, r.headers, r.data) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("bucket", [recordings.BUCKET_ENTRIES, 7])
def test_corpus_equals_a_plain_loop(spark, name, bucket, monkeypatch):
    monkeypatch.setattr(recordings, "BUCKET_ENTRIES", bucket)
    recorded = jobs.read_table(spark, data_dir(name), "recorded_requests")
    want = _plain(recorded.collect())
    assert len(want) > 100 and _found(recordings.recorded_corpus(recorded)) == want


def test_hosts_paths_and_headers(spark):
    # Made-up recordings for this test.
    fields = [("Cookie", "a=1"), (":path", "/"), ("accept", "x"), ("cookie", "b=2"), ("Accept", "y"), (None, "z"), ("q", None)]
    urls = ["HTTPS://Shop.test:443?q=1#top", "http://shop.test", "http://shop.test:/a", "http://cdn.test/shop.test",
            "ftp://shop.test/", "http://shop.test/a\nb#c", "http://shop.test/#again"]
    rows = [(1, i, "SHOP.test", "GET", url, fields if i == 0 else None, None) for i, url in enumerate(urls)]
    found = _found(recordings.recorded_corpus(spark.createDataFrame(rows, schemas.RECORDED_REQUESTS)))
    file = "Legitimate/shop.test.json"
    assert found == {(file, 0): ("GET", "/?q=1", {"Cookie": "a=1; b=2", "accept": "x, y"}, ""),
                     (file, 1): ("GET", "/", {}, ""), (file, 2): ("GET", "/a\nb", {}, "")}


def test_written_files_give_the_same_requests(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "work_folder", lambda *_: f"{scratch}/out")
    want = _found(jobs.recorded_corpus(spark, data_dir("sf0.001")))
    files = corpus.classify_files(corpus.read_corpus_folder(spark, f"{scratch}/out"))
    assert want and _found(corpus.requests_from_files(files)) == want
    assert os.listdir(f"{scratch}/out") == ["Legitimate"]
