"""Web archives written and read as tables of record chunks.

A payload longer than a chunk becomes a first record and continuation records,
one row each, so neither side ever holds a whole archive, and the reader never
a whole payload.  Chunks carry the digest and size of all that came so far.
Equal payloads are stored once; later ones become revisit records.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BREAK = "\r\n\r\n"
_ID = "urn:page:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("page_id long, chunk int, last boolean, record_type string, refers_to long, "
          "payload_bytes long, payload_digest string, data binary")


def revisits(pages: DataFrame, least: int) -> DataFrame:
    """``page_id, _digest, refers_to`` of pages whose payload an earlier page has.

    Only payloads of ``least`` bytes or more count; the page with the smallest
    id keeps the payload.  Digests travel without their texts.
    """
    digests = pages.filter(F.octet_length("_html") >= least).select(
        "page_id", F.sha2("_html", 256).alias("_digest")).filter("page_id is not null")
    first = digests.groupBy("_digest").agg(F.min("page_id").alias("refers_to"))
    return digests.join(first, "_digest").filter("page_id != refers_to").distinct()


def _head(*lines: tuple[str, Column | str]) -> Column:
    """Header lines; those whose value is null are left out."""
    return F.concat_ws("\r\n", *[
        F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value)
        for name, value in lines])


def write_archives(pages: DataFrame, path: str, date: str, least: int = 100,
                   chunk: int = 1 << 20) -> None:
    """One WARC record per row of ``pages`` (``page_id, url, html``), as gzip files under ``path``.

    Payloads are the html in UTF-8; null is empty.  ``chunk`` is in characters.
    A page without an id is always a record of its own.
    """
    pages = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("_url"),
                         F.coalesce("html", F.lit("")).alias("_html"))
    earlier = revisits(pages, least)
    size, digest = F.col("_size"), F.sha2("_html", 256)
    rows = (pages.withColumn("_digest", digest).join(earlier, ["page_id", "_digest"], "left")
            .withColumn("_again", F.col("refers_to").isNotNull())
            .withColumn("_size", F.octet_length("_html").cast("string"))
            # The payload is cut once, in one pass; each row then carries its own piece only.
            .withColumn("_pieces", F.when(F.col("_again"), F.array(F.lit("")))
                        .when(F.octet_length("_html") <= chunk, F.array("_html"))
                        .otherwise(F.regexp_extract_all(
                            "_html", F.lit(f"(?s).{{1,{chunk}}}"), F.lit(0))))
            .withColumn("_chunks", F.size("_pieces"))
            .select("page_id", "_url", "_digest", "refers_to", "_again", "_size", "_chunks",
                    F.posexplode("_pieces").alias("_at", "_piece"))
            .withColumn("_chunk", F.col("_at") + 1))
    own = F.concat(F.lit(f"<{_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    first, many = F.col("_chunk") == 1, F.col("_chunks") > 1
    http = F.when(first, F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        size, F.lit(_BREAK))).otherwise("")
    block = F.concat(http, F.col("_piece"))
    head = _head(
        ("WARC-Type", F.when(~first, "continuation").when(F.col("_again"), "revisit")
         .otherwise("response")),
        ("WARC-Record-ID", F.when(first, F.concat(own, F.lit(">"))).otherwise(
            F.concat(own, F.lit("#"), F.col("_chunk").cast("string"), F.lit(">")))),
        ("WARC-Date", date),
        ("WARC-Target-URI", F.col("_url")),
        ("WARC-Segment-Number", F.when(many, F.col("_chunk").cast("string"))),
        ("WARC-Segment-Origin-ID", F.when(~first, F.concat(own, F.lit(">")))),
        ("WARC-Segment-Total-Length", F.when(many & (F.col("_chunk") == F.col("_chunks")), size)),
        ("WARC-Profile", F.when(F.col("_again"), _SAME_PAYLOAD)),
        ("WARC-Refers-To", F.concat(F.lit(f"<{_ID}"), F.col("refers_to").cast("string"),
                                    F.lit(">"))),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha256:"), F.col("_digest")))),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", F.octet_length(block).cast("string")))
    # Each row ends with the two line breaks that close a record.
    (rows.select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit(_BREAK), block).alias("value"))
     .write.option("lineSep", _BREAK).option("compression", "gzip").text(path))


def _number(value: str | None) -> int | None:
    text = (value or "").strip("<>").removeprefix(_ID).partition("#")[0]
    return int(text) if text else None


class ArchiveReader:
    """Parses an archive from pieces of any size into chunk rows."""

    def __init__(self, with_data: bool):
        self.with_data, self.buffer, self.left = with_data, bytearray(), None
        self.fields: dict[str, str] = {}

    def feed(self, piece: bytes) -> Iterator[tuple]:
        self.buffer += piece
        while True:
            if self.left is None:
                # A payload that ends with a line break can leave one after a file's last record.
                while self.buffer[:2] == b"\r\n":
                    del self.buffer[:2]
                head, found, _ = bytes(self.buffer).partition(b"\r\n\r\n")
                if not found:
                    return
                del self.buffer[:len(head) + 4]
                self._open(head.decode("utf-8", "replace"))
            if self.http and self.left:
                head, found, _ = bytes(self.buffer).partition(b"\r\n\r\n")
                if not found:
                    return
                del self.buffer[:len(head) + 4]
                self.left -= len(head) + 4
                self.declared = int(head.rpartition(b"Content-Length: ")[2])
                self.http = False
            if len(self.buffer) < min(self.left + 4, 1 << 20):
                return
            data = bytes(self.buffer[:self.left])
            del self.buffer[:len(data)]
            self.left -= len(data)
            self.digest.update(data)
            self.size += len(data)
            ended = not self.left and len(self.buffer) >= 4
            yield self._row(data, ended)
            self.chunk += 1
            if ended:
                del self.buffer[:4]
                self.left = None

    def _open(self, head: str) -> None:
        self.fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
        self.left = int(self.fields["Content-Length"])
        self.http = self.fields["WARC-Type"] != "continuation"
        if self.http:
            self.kind, self.refers = self.fields["WARC-Type"], self.fields.get("WARC-Refers-To")
            self.page = _number(self.fields["WARC-Record-ID"])
            self.digest, self.size, self.chunk = hashlib.sha256(), 0, 0

    def _row(self, data: bytes, ended: bool) -> tuple:
        again = self.kind == "revisit"
        last = ended and ("WARC-Segment-Number" not in self.fields
                          or "WARC-Segment-Total-Length" in self.fields)
        digest = (self.fields["WARC-Payload-Digest"].removeprefix("sha256:") if again
                  else self.digest.hexdigest())
        return (self.page, self.chunk, last, self.kind, _number(self.refers),
                self.declared if again else self.size, digest, data if self.with_data else None)


def read_chunks(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The archives' payloads as rows of one chunk each.

    ``payload_bytes`` and ``payload_digest`` cover the record up to and with the
    chunk, so those of the ``last`` chunk are the whole payload's; a revisit has
    one row, with the figures of the payload it refers to.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = ArchiveReader(with_data)
        for batch in batches:
            rows, held = [], 0
            for piece in batch["value"]:
                for row in reader.feed(bytes(piece) + b"\r\n\r\n"):
                    rows.append(row)
                    held += len(row[-1] or b"")
                if held > 1 << 24:
                    yield _frame(rows)
                    rows, held = [], 0
            yield _frame(rows)

    # Gzip files aren't split, so the pieces of a record arrive in order.
    pieces = spark.read.option("lineSep", _BREAK).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInPandas(parse, CHUNKS)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in CHUNKS.split(", ")])
    return frame.astype({"page_id": "Int64", "refers_to": "Int64"})
