"""Inserting TSV lines into an analytical database over HTTP.

A Python data source (``format("tsv_http_insert")``) whose tasks each
receive their lines as Arrow batches and POST them in batches as
``INSERT INTO <table> FORMAT TSV``: the statement URL-encoded in the
``query`` parameter, the body unchunked UTF-8 ``text/plain`` made of whole
newline-terminated lines. Any status other than 200, redirects included, fails the
task (and, after Spark's task retries, the job). An empty partition sends nothing.

Options: ``url`` (server address), ``table``, ``user``, ``password``,
``batch_size`` (lines per request, default 5000), ``timeout`` (seconds).
A ``file:`` url stands in for the server: each request is written to that
folder instead (request line and body), for dry runs and tests. Its file names start
with the number of the writing task and that of its request, see :func:`sent_lines`.

Delivery is at least once: a retried task or replayed micro-batch sends its
lines again.
"""

from __future__ import annotations

import base64
import os
import sys
import urllib.error
import urllib.parse
import urllib.request
import uuid
from dataclasses import dataclass

from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter,
                                    DataSourceStreamArrowWriter, WriterCommitMessage)

FORMAT = "tsv_http_insert"
DEFAULT_BATCH = 5000


@dataclass
class SentBatches(WriterCommitMessage):
    requests: int
    lines: int


def insert_url(base: str, table: str) -> str:
    """The request URL: the INSERT statement URL-encoded as ``query``."""
    statement = f"INSERT INTO {table} FORMAT TSV"
    return base + ("&" if "?" in base else "?") + "query=" + urllib.parse.quote_plus(statement)


def request_body(lines: list[str]) -> bytes:
    return "".join(line + "\n" for line in lines).encode("utf-8")


class StayPut(urllib.request.HTTPRedirectHandler):
    """Follows no redirect: the new request would be a GET without the lines."""

    def redirect_request(self, *args):
        return None


class _Sender:
    def __init__(self, options: dict[str, str]):
        self.base = options["url"]
        self.table = options["table"]
        self.user = options.get("user")
        self.password = options.get("password")
        self.batch_size = int(options.get("batch_size", DEFAULT_BATCH))
        self.timeout = float(options.get("timeout", 60))
        self.opener = urllib.request.build_opener(StayPut)
        self.requests = 0

    def post(self, lines: list[str]) -> None:
        url = insert_url(self.base, self.table)
        body = request_body(lines)
        if url.startswith("file:"):
            self._capture(url, body)
            return
        headers = {"Content-Type": "text/plain; charset=UTF-8", "Content-Length": str(len(body))}
        if self.user is not None:
            token = base64.b64encode(f"{self.user}:{self.password or ''}".encode()).decode()
            headers["Authorization"] = "Basic " + token
        request = urllib.request.Request(url, data=body, headers=headers, method="POST")
        try:
            with self.opener.open(request, timeout=self.timeout) as response:
                status, detail = response.status, response.read()
        except urllib.error.HTTPError as err:
            status, detail = err.code, err.read()
        if status != 200:
            raise RuntimeError(f"insert into {self.table} failed with HTTP {status}: "
                               f"{detail.decode('utf-8', 'replace')}")

    def _capture(self, url: str, body: bytes) -> None:
        folder, _, query = url.removeprefix("file:").partition("?")
        task = TaskContext.get()
        name = f"{task.partitionId() if task else 0}-{self.requests}-{uuid.uuid4().hex}"
        self.requests += 1
        os.makedirs(os.path.join(folder, "bodies"), exist_ok=True)
        os.makedirs(os.path.join(folder, "requests"), exist_ok=True)
        with open(os.path.join(folder, "bodies", name + ".tsv"), "wb") as f:
            f.write(body)
        with open(os.path.join(folder, "requests", name + ".txt"), "w") as f:
            f.write(f"POST ?{query} {len(body)}\n")

    def send_all(self, record_batches) -> SentBatches:
        """Send the lines of Arrow record batches, ``batch_size`` per request."""
        buffer: list[str] = []
        requests = lines = 0
        for record_batch in record_batches:
            buffer.extend(record_batch.column(0).to_pylist())
            while len(buffer) >= self.batch_size:
                chunk, buffer = buffer[:self.batch_size], buffer[self.batch_size:]
                self.post(chunk)
                requests, lines = requests + 1, lines + len(chunk)
        if buffer:
            self.post(buffer)
            requests, lines = requests + 1, lines + len(buffer)
        return SentBatches(requests, lines)


class TsvHttpWriter(DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)

    def write(self, iterator) -> SentBatches:
        return _Sender(self.options).send_all(iterator)


class TsvHttpStreamWriter(DataSourceStreamArrowWriter):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)

    def write(self, iterator) -> SentBatches:
        return _Sender(self.options).send_all(iterator)

    def commit(self, messages, batchId) -> None:
        pass

    def abort(self, messages, batchId) -> None:
        pass


class TsvHttpDataSource(DataSource):
    """Writes a single string column of TSV lines as HTTP INSERT requests."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "line string"

    def writer(self, schema, overwrite: bool) -> TsvHttpWriter:
        return TsvHttpWriter(self.options)

    def streamWriter(self, schema, overwrite: bool) -> TsvHttpStreamWriter:
        return TsvHttpStreamWriter(self.options)


def register(spark: SparkSession) -> None:
    """Register the data source; its code travels with the tasks.

    The module is pickled by value, so Python workers need neither this
    package installed nor any path set up to run the writer.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(TsvHttpDataSource)


def write_http(lines: DataFrame, url: str, table: str, user: str | None = None,
               password: str | None = None, batch_size: int = DEFAULT_BATCH) -> None:
    """POST the ``line`` column of ``lines`` to ``url`` in batches of lines."""
    register(lines.sparkSession)
    options = {"url": url, "table": table, "batch_size": str(batch_size)}
    if user is not None:
        options["user"] = user
        options["password"] = password or ""
    lines.select("line").write.format(FORMAT).options(**options).mode("append").save()


def sent_lines(spark: SparkSession, folder: str, batch_size: int = DEFAULT_BATCH) -> DataFrame:
    """Lines that a ``file:`` url at ``folder`` received: writer, position and line.

    ``writer`` is the number of the sending task and ``position`` counts its lines from 1 in
    the order sent. ``batch_size`` is that of the delivery.
    """
    sent = F.split(F.element_at(F.split("_metadata.file_path", "/"), -1), "-")
    bodies = spark.read.text(f"{folder}/bodies", wholetext=True).select(
        sent[0].cast("long").alias("writer"), sent[1].cast("long").alias("request"), F.rtrim("value", F.lit("\n")).alias("value"))
    return bodies.select("writer", "request", F.posexplode(F.split("value", "\n")).alias("place", "line")).select(
        "writer", (F.col("request") * batch_size + F.col("place") + 1).alias("position"), "line")
