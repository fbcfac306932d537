"""Web pages written to WARC archives and read back."""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.tables import saved, small

#: Payloads from this size on are stored once; later copies refer to the first.
LEAST_SHARED_BYTES = 100
#: Page ids are counted in this many equal ranges to cut them into segments of even size.
RANGES = 4096
#: Payload bytes of a segment, which one task writes, and the least number of segments.
SEGMENT_BYTES, LEAST_SEGMENTS = 256 << 20, 16
#: Tasks that read archives, at most; each reads one or more files.
MOST_READERS = 10_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "name string, temporary string, records long, bytes long, sha256 string"


def _record_id(page_id: int | str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def record(page: dict, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or for a revisit only the response's header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + (page["html"] or "").encode()
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "")
    header = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(url + page["payload_digest"] if page["page_id"] is None else page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
    }
    if page["page_id"] is not None:
        header["Page-ID"] = page["page_id"]
    if revisit:
        header |= {"WARC-Profile": REVISIT, "WARC-Refers-To": _record_id(page["refers_to"]), "Refers-To-Page-ID": page["refers_to"]}
    header |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, file_bytes: int = 1 << 30, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write page_id, url and html of ``pages`` as compressed WARC files below ``folder``; returns the manifest.

    Records are sorted by page_id.  Of equal payloads of ``LEAST_SHARED_BYTES``
    or more, the one with the smallest page_id is a response and the others
    revisit it.  Files roll when they reach ``file_bytes``.  The same pages
    give the same files, however they are partitioned.

    Files get temporary names, unique to each attempt.  Once all are complete,
    the manifest is stored and they are renamed; what a lost or repeated task
    left behind is in no manifest.  A NULL html is an empty payload.  A page
    without an id comes first, and is always a response.
    """
    measured = pages.select("page_id", "url", "html", F.sha2(F.coalesce("html", F.lit("")), 256).alias("payload_digest"), F.coalesce(F.octet_length("html"), F.lit(0)).cast("long").alias("payload_bytes"))
    copies = measured.where(F.col("payload_bytes") >= LEAST_SHARED_BYTES).groupBy("payload_digest")
    copies = saved(copies.agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc_copies")

    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    place = F.when(F.col("page_id").isNull(), F.lit(-1)).otherwise(F.floor((F.col("page_id").cast("double") - float(low or 0)) / (float(high or 0) - float(low or 0) + 1) * RANGES))
    sizes = measured.groupBy(place.alias("range")).agg(F.sum("payload_bytes").alias("size")).orderBy("range").collect()
    total = sum(row["size"] for row in sizes)
    segments = max(LEAST_SEGMENTS, total // SEGMENT_BYTES)
    before, cut = 0, []
    for row in sizes:
        cut.append((row["range"], before * segments // max(total, 1)))
        before += row["size"]
    cut = pages.sparkSession.createDataFrame(cut, "range long, segment long")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out = segment = None
        number = 0

        def close() -> pa.RecordBatch:
            out.close()
            row = {"name": name, "temporary": temporary, "records": records, "bytes": size, "sha256": digest.hexdigest()}
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for low in range(0, len(batch), 100):
                for page in batch.slice(low, 100).to_pylist():
                    if out and (page["segment"] != segment or size >= file_bytes):
                        yield close()
                        out = None
                    if not out:
                        number = number + 1 if page["segment"] == segment else 0
                        segment = page["segment"]
                        name = f"pages-{segment:06d}-{number:05d}.warc.gz"
                        temporary = f".{name}.{uuid.uuid4().hex}"
                        out, records, size, digest = store.open_output_stream(f"{root}/{temporary}", compression=None), 0, 0, hashlib.sha256()
                    pack = zlib.compressobj(6, wbits=31)
                    member = pack.compress(record(page, date)) + pack.flush()
                    out.write(member)
                    digest.update(member)
                    records, size = records + 1, size + len(member)
        if out:
            yield close()

    first = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    dealt = measured.join(small(copies), "payload_digest", "left").withColumn("refers_to", first).drop("first")
    dealt = dealt.withColumn("range", place).join(F.broadcast(cut), "range").drop("range")
    dealt = dealt.repartition("segment").sortWithinPartitions("segment", "page_id", "url", "payload_digest")
    manifest = saved(dealt.mapInArrow(write, MANIFEST), "warc_manifest")

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if store.get_file_info(f"{root}/{row['temporary']}").type != fs.FileType.NotFound:  # else an earlier attempt has renamed it
                    store.move(f"{root}/{row['temporary']}", f"{root}/{row['name']}")
            yield batch

    return saved(manifest.mapInArrow(rename, MANIFEST), "warc_manifest").drop("temporary")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Records of the files in ``manifest``: page_id, url, html, payload_bytes, payload_digest, record_type, refers_to.

    The digest of a response is computed from the payload read; html is NULL in
    revisits, whose size and digest are those of the page they refer to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                rows = []
                with store.open_input_file(f"{root}/{name}") as file, gzip.open(file) as lines:
                    while lines.readline():  # the version, at the start of each record
                        header = {}
                        while (line := lines.readline().decode().rstrip("\r\n")) != "":
                            key, _, value = line.partition(": ")
                            header[key] = value
                        http, _, payload = lines.read(int(header["Content-Length"])).partition(b"\r\n\r\n")
                        lines.read(4)
                        response = header["WARC-Type"] == "response"
                        rows.append(
                            {
                                "page_id": int(header["Page-ID"]) if "Page-ID" in header else None,
                                "url": header["WARC-Target-URI"],
                                "html": payload.decode() if response else None,
                                "payload_bytes": len(payload) if response else int(http.rpartition(b" ")[2]),
                                "payload_digest": hashlib.sha256(payload).hexdigest() if response else header["WARC-Payload-Digest"].partition(":")[2],
                                "record_type": header["WARC-Type"],
                                "refers_to": None if response else int(header["Refers-To-Page-ID"]),
                            }
                        )
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    text, number = pa.string(), pa.int64()
    schema = pa.schema([("page_id", number), ("url", text), ("html", text), ("payload_bytes", number), ("payload_digest", text), ("record_type", text), ("refers_to", number)])
    files = manifest.count()
    spread = manifest.select("name").repartition(max(1, min(files, MOST_READERS)), "name")  # a stated number of tasks is never merged
    return spread.mapInArrow(read, "page_id long, url string, html string, payload_bytes long, payload_digest string, record_type string, refers_to long")
