"""Web archives: captures written as WARC records and put together again.

Each capture is three records: the request, the response and its metadata.  The
first and last name the response they belong to as concurrent; that is how the
reader joins the three into one nested row, in whatever files and order they
lie.  A page whose payload another page has too is written as a revisit, without
the payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.tables import read_table
from orderlake.session import work_dir

LINE = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, type string, concurrent_to string, url string, page_id long, refers_to long, "
          "payload_bytes long, payload_digest string, payload binary, fields string")


def _lines(*parts) -> F.Column:
    """Header lines; a part that is null leaves its line out."""
    return F.concat(F.concat_ws(LINE, *parts), F.lit(LINE + LINE))


def _record(kind, record_id, url, block, *more) -> F.Column:
    header = _lines(F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record_id),
                    F.lit("WARC-Date: 1970-01-01T00:00:00Z"), F.concat(F.lit("WARC-Target-URI: "), url), *more,
                    F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(header, block)


def write_archives(pages: DataFrame, path: str, shared_from: int = 1000, captures_per_file: int = 20_000) -> None:
    """Writes ``pages(page_id, url, html)`` as compressed WARC files under ``path``.

    A null html is an empty payload.  Of pages with equal payloads of at least
    ``shared_from`` bytes, the one with the largest id is the response and the
    others revisit it; rows that repeat that id are responses too.  Spark's own
    writer commits the files, so a lost task leaves none behind.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7f]", "%20")
    pages = pages.select("page_id", url.alias("url"), html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html).alias("digest"))
    latest = (pages.where(F.col("size") >= shared_from).groupBy("digest")
              .agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    pages = pages.join(latest, "digest", "left").withColumn("id", F.format_string("<urn:uuid:%s>", F.expr("uuid()")))
    revisit = F.coalesce(F.col("latest") != F.col("page_id"), F.lit(False))
    page = F.concat(F.lit("page-id: "), F.col("page_id").cast("string"))
    beside = F.concat(F.lit("WARC-Concurrent-To: "), F.col("id"))
    part = lambda name: F.regexp_replace("id", ">$", f"/{name}>")
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"))
    http = _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), F.concat(F.lit("Content-Length: "), F.col("size")))
    request = _record(F.lit("request"), part("request"), F.col("url"), _lines(F.concat(F.lit("GET "), F.col("url"), F.lit(" HTTP/1.1"))), beside)
    response = _record(
        F.when(revisit, "revisit").otherwise("response"), F.col("id"), F.col("url"), F.concat(http, F.when(revisit, "").otherwise(F.col("html"))), digest,
        F.when(revisit, F.lit(f"WARC-Profile: {PROFILE}")), F.when(revisit, F.concat(F.lit("WARC-Refers-To-Page: "), F.col("latest"))))
    metadata = _record(F.lit("metadata"), part("metadata"), F.col("url"), _lines(page), beside)
    (pages.select(F.concat_ws(LINE + LINE, request, response, metadata).alias("value")).write
     .option("lineSep", LINE + LINE).option("compression", "gzip").option("maxRecordsPerFile", captures_per_file).text(path))


def records_of(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and content block of each record of an archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives under ``path``, one row each.

    Sizes and digests of responses are taken from the payloads themselves.  Each
    file is read by one task, record by record.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, block in records_of(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    kind, head, payload = fields.get("warc-type"), block, None
                    size = digest = page = None
                    if kind in ("response", "revisit"):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    named = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split(LINE) if ": " in line)
                    if kind == "revisit":
                        size, digest, payload = int(named["Content-Length"]), fields["warc-payload-digest"].partition(":")[2], None
                    if kind == "metadata":
                        page = named.get("page-id")
                    refers = fields.get("warc-refers-to-page")
                    rows.append((fields.get("warc-record-id"), kind, fields.get("warc-concurrent-to"), fields.get("warc-target-uri"), page and int(page),
                                 refers and int(refers), size, digest, payload, head.decode("utf-8", "replace")))
                    if len(rows) == 3000:
                        yield _frame(rows)
                        rows = []
                yield _frame(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, RECORD)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})


def assemble_captures(records: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per capture: ``capture_id, url`` and its ``response``, ``request`` and ``metadata``.

    Records are joined through the response that they name as concurrent.  A
    part without a record is null; records that name no response are left out.
    """
    kept = ["type", "page_id", "refers_to", "payload_bytes", "payload_digest", "fields", *["payload"] * payloads]
    part = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), F.struct(*kept)), ignorenulls=True)
    return (records.withColumn("capture_id", F.coalesce("concurrent_to", "record_id")).groupBy("capture_id")
            .agg(F.first("url", ignorenulls=True).alias("url"), part("response", "revisit").alias("response"), part("request").alias("request"),
                 part("metadata").alias("metadata")).where("response is not null"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Writes every page to archives, reads them back and tells how each was kept."""
    path = work_dir(spark, "web_archive")
    write_archives(read_table(spark, base, "pages"), path)
    captures = assemble_captures(read_records(spark, path), payloads=False)
    return captures.select("metadata.page_id", "response.payload_bytes", "response.payload_digest",
                           F.col("response.type").alias("record_type"), "response.refers_to")
