"""Download series payloads and workbooks into a landing folder in parallel."""

import hashlib
import http.client
import posixpath
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date
from urllib.parse import quote, urlencode, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from countyweave.storage import paths
from countyweave.storage.store import TableStore

# Spark redacts settings with "secret" in their name from its event log.
API_KEY_SETTING = "spark.countyweave.series.secret"
REQUEST_COLUMNS = ["file_id", "feed", "file_label", "address"]
DOWNLOAD_RESULT_SCHEMA = "file_id bigint, feed string, fetched boolean, byte_count bigint, sha256 string, landed_as string, failure string"

# Request timeout in seconds and file extension for each feed.
TIMEOUTS = {"series": 30, "hpi": 60}
EXTENSIONS = {"series": "json", "hpi": "xlsx"}

_WEB_SCHEMES = ("http", "https")


@dataclass(frozen=True)
class Downloader:
    """Downloads files on executors. The API key is passed only in this object, never in rows, plans or messages."""

    landing_uri: str
    start_date: date
    api_key: str | None = field(default=None, repr=False)

    def url(self, request: dict) -> str:
        """Build the request URL. HTTP(S) series requests get query parameters such as the series id and start date."""
        parsed_url = urlsplit(request["address"])
        if (
            parsed_url.scheme not in (*_WEB_SCHEMES, "file")
            or request["feed"] not in TIMEOUTS
        ):
            raise ValueError(
                "Only series and workbooks at web or file addresses are served"
            )
        if request["feed"] != "series" or parsed_url.scheme not in _WEB_SCHEMES:
            return request["address"]
        if not self.api_key:
            raise PermissionError(f"{API_KEY_SETTING} is not set")
        # Query parameters expected by the series API.
        parameters = {
            "series_id": request["file_label"],
            "api_key": self.api_key,
            "file_type": "json",
            "observation_start": self.start_date.isoformat(),
        }
        return parsed_url._replace(
            query="&".join(filter(None, [parsed_url.query, urlencode(parameters)]))
        ).geturl()

    def serve(self, request: dict) -> dict:
        """Download one file to the landing folder, without retries, and return the download result."""
        result = {
            "file_id": request["file_id"],
            "feed": request["feed"],
            "fetched": False,
        }
        try:
            with urllib.request.urlopen(
                self.url(request), timeout=TIMEOUTS[request["feed"]]
            ) as response:
                content = response.read()
        except urllib.error.HTTPError as error:
            return {**result, "failure": f"HTTP {error.code}"}
        except (OSError, ValueError, http.client.HTTPException) as error:
            # Record only the exception type, as the message may include the URL with the API key.
            return {**result, "failure": type(error).__name__}
        return {
            **result,
            "fetched": True,
            "byte_count": len(content),
            "sha256": hashlib.sha256(content).hexdigest(),
            "landed_as": self._land(request, content),
        }

    def _land(self, request: dict, content: bytes) -> str:
        """Write to a hidden temp file and rename it, so that a failed or retried task leaves no partial output."""
        feed = request["feed"]
        relative_path = f"{feed}/{_safe_folder_name(request['file_label'])}/{request['file_id']}.{EXTENSIONS[feed]}"
        file_system, root = FileSystem.from_uri(self.landing_uri)
        folder = posixpath.dirname(f"{root}/{relative_path}")
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        file_system.move(temp_path, f"{root}/{relative_path}")
        return relative_path


def _safe_folder_name(label: str | None) -> str:
    """Percent-encode a label as a single path segment, preventing path traversal and hidden folder names."""
    name = quote(label or "unlabelled", safe="")
    return f"%{ord(name[0]):02X}{name[1:]}" if name.startswith((".", "_")) else name


def land_payloads(
    requests: DataFrame, store: TableStore, start_date: date
) -> DataFrame:
    """Download every ``address`` and write its content unchanged to the store's ``landing/`` folder.

    Files are named ``<feed>/<label>/<file_id>.<extension>``, which is the layout that the ingest jobs
    read. Returns one row per request with its ``fetched`` status, content size and checksum. The full
    results, including failure reasons, are saved to ``reports/downloads``.
    """
    spark = requests.sparkSession
    landing_uri = paths.qualify_path(spark, store.path("landing"))
    downloader = Downloader(
        landing_uri, start_date, spark.conf.get(API_KEY_SETTING, None)
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(DOWNLOAD_RESULT_SCHEMA))

    def download(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [downloader.serve(row) for row in batch.to_pylist()], arrow_schema
            )

    partitioned = requests.select(REQUEST_COLUMNS).repartition(
        spark.sparkContext.defaultParallelism, "file_id"
    )
    return store.report(
        "downloads", partitioned.mapInArrow(download, DOWNLOAD_RESULT_SCHEMA)
    ).drop("landed_as", "failure")
