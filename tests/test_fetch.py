"""Test the downloader with stubbed HTTP requests, a dummy API key and placeholder URLs."""

import hashlib
import io
import urllib.error
import urllib.request
from datetime import date
from urllib.parse import parse_qsl, urlsplit

import pytest
from countyweave.sources.fetch import Downloader

API_KEY = "made-up-key"
SERIES_SOURCE = {
    "file_id": 1,
    "feed": "series",
    "file_label": "A&B",
    "address": "https://example.org/data?units=lin",
}
WORKBOOK_SOURCE = {
    "file_id": 2,
    "feed": "hpi",
    "file_label": None,
    "address": "https://example.org/prices.xlsx",
}


@pytest.fixture
def downloader(tmp_path) -> Downloader:
    return Downloader((tmp_path / "landing").as_uri(), date(2015, 1, 1), API_KEY)


@pytest.fixture
def calls(monkeypatch) -> list[tuple[str, int]]:
    recorded_calls = []

    def fake_urlopen(url: str, timeout: int) -> io.BytesIO:
        recorded_calls.append((url, timeout))
        return io.BytesIO(b"content")

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return recorded_calls


def test_http_requests_use_expected_parameters_and_timeouts(downloader, calls):
    results = [downloader.serve(SERIES_SOURCE), downloader.serve(WORKBOOK_SOURCE)]
    (series_url, series_timeout), workbook_call = calls
    parameters = {
        "series_id": "A&B",
        "api_key": API_KEY,
        "file_type": "json",
        "observation_start": "2015-01-01",
    }
    assert dict(parse_qsl(urlsplit(series_url).query)) == {"units": "lin", **parameters}
    assert (series_timeout, workbook_call) == (30, (WORKBOOK_SOURCE["address"], 60))
    assert API_KEY not in repr([results, downloader])


@pytest.mark.parametrize(
    ("error", "failure"),
    [
        (urllib.error.HTTPError(API_KEY, 429, API_KEY, None, None), "HTTP 429"),
        (TimeoutError(API_KEY), "TimeoutError"),
    ],
)
def test_failed_download_is_reported_without_leaking_api_key(
    downloader, monkeypatch, error, failure
):
    def raise_error(url: str, timeout: int):
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", raise_error)
    assert downloader.serve(SERIES_SOURCE) == {
        "file_id": 1,
        "feed": "series",
        "fetched": False,
        "failure": failure,
    }


@pytest.mark.parametrize(
    "change",
    [{"address": "ftp://example.org/x"}, {"address": None}, {"feed": "../health"}],
)
def test_invalid_requests_are_not_sent(downloader, calls, change):
    assert not downloader.serve(WORKBOOK_SOURCE | change)["fetched"]
    assert calls == []


@pytest.mark.parametrize("label", ["..", "../../escape", "_hidden"])
def test_file_label_cannot_cause_path_traversal(downloader, calls, tmp_path, label):
    downloader.serve(SERIES_SOURCE | {"file_label": label})
    (downloaded_path,) = tmp_path.rglob("*.json")
    assert downloaded_path.parent.parent == tmp_path / "landing" / "series"
