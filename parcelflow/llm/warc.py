"""Web archives as seekable Zstandard bundles.

Each archive is a row of independent Zstandard frames that hold whole WARC
records, with a seek table in a last, skippable frame. An index maps each record
to its frame and its offset there, so one record can be read without unpacking
the rest, while any Zstandard tool can unpack the whole file. Pages with equal
payloads are stored once; the others revisit that record.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm import steps
from parcelflow.session import saved, table_path, work_path

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 256 << 20
# Payloads from this size on are stored once.
REVISIT_BYTES = 1000
# Seekable format: a skippable frame with the sizes of all frames and a footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
INDEX_TYPE = "page_id long, archive string, frame int, offset long, length long"
RECORD_TYPE = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
               "url string, payload binary")


def record(name: str, page_id: int | None, url: str | None, stored: tuple[str, int | None] | None, digest: str, size: int,
           payload: bytes) -> bytes:
    """One WARC record called ``name``. With ``stored``, the name and page of
    the record that has the payload, it is a revisit and has no block of its own."""
    head = {
        "WARC-Type": "revisit" if stored else "response", "WARC-Record-ID": f"<urn:sha1:{name}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join(x for x in url or "" if x.isprintable()), "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": size,
    }
    if page_id is not None:
        head["X-Page-ID"] = page_id
    if stored:
        head |= {"WARC-Refers-To": f"<urn:sha1:{stored[0]}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        if stored[1] is not None:
            head["X-Refers-To-Page-ID"] = stored[1]
        block = b""
    else:
        head["Content-Type"] = "application/http; msgtype=response"
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % size + payload
    head["Content-Length"] = len(block)
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one WARC record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name]) if name in fields else None
    block = rest[:int(fields["Content-Length"])]
    return {"page_id": page("X-Page-ID"), "payload_bytes": int(fields["X-Payload-Length"]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"],
            "refers_to": page("X-Refers-To-Page-ID"), "url": fields["WARC-Target-URI"] or None,
            "payload": block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None}


class Bundle:
    """Writes one archive. The file gets its name when it is complete, so a
    task that dies or runs twice leaves no half-written archive under it."""

    def __init__(self, path: str):
        self.store, self.path = fs.FileSystem.from_uri(path)
        self.partial = f"{self.path}.{uuid.uuid4().hex}.partial"
        self.out = self.store.open_output_stream(self.partial, compression=None)
        self.frames: list[tuple[int, int]] = []
        self.size = 0
        self.packer = zstandard.ZstdCompressor(level=3)

    def add(self, records: list[bytes]) -> None:
        data = b"".join(records)
        packed = self.packer.compress(data)
        self.out.write(packed)
        self.frames.append((len(packed), len(data)))
        self.size += len(packed)

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()
        self.store.move(self.partial, self.path)


def frame_places(file, size: int) -> list[tuple[int, int]]:
    """(offset, packed size) of each frame, from the archive's seek table."""
    file.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", file.read(9))
    if magic != SEEKABLE_MAGIC:
        raise ValueError("the archive has no seek table")
    file.seek(size - 9 - 8 * count)
    packed = [a for a, _ in struct.iter_unpack("<II", file.read(8 * count))]
    return [(sum_before, p) for sum_before, p in zip([0, *_sums(packed)], packed, strict=False)]


def _sums(values: list[int]) -> Iterator[int]:
    total = 0
    for value in values:
        total += value
        yield total


def write_archives(pages: DataFrame, folder: str, row: Column | None = None) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives under ``folder`` and
    return the index of their records. Null html counts as empty. Ids can be
    null or repeated: every row gets a record.

    ``row`` is a string that no two rows share and that stays the same when
    ``pages`` are read again. Without it, a saved copy of the rows is numbered.

    Of equal payloads of at least ``REVISIT_BYTES``, one with the largest
    page_id is stored. Each task writes its own rows; only digests are grouped,
    and a digest's rows are never gathered.
    """
    if row is None:
        pages = steps.saved(pages.withColumn("_row", F.monotonically_increasing_id().cast("string")))
        row = F.col("_row")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.sha1(row).alias("name"), "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = pages.where(F.octet_length("payload") >= REVISIT_BYTES).select("name", "page_id", "digest")
    stored = large.groupBy("digest").agg(F.max(F.struct("page_id", "name")).alias("stored"), F.count("*").alias("copies")).where("copies > 1")
    revisits = saved(large.join(stored, "digest").where("name != stored.name").select(
        "name", F.col("stored.name").alias("stored_name"), F.col("stored.page_id").cast("string").alias("stored_page")))
    # Ids go to Python as text, since pandas would round large ones beside nulls.
    rows = pages.join(revisits, "name", "left").select(
        "name", F.col("page_id").cast("string"), "url", "payload", "digest", "stored_name", "stored_page")
    store, place = fs.FileSystem.from_uri(folder)
    store.create_dir(place, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, bundle = TaskContext.get().partitionId(), 0, None
        waiting: list[bytes] = []
        entries: list[tuple] = []
        size = 0

        def flush() -> pd.DataFrame:
            nonlocal waiting, entries, size
            bundle.add(waiting)
            done = pd.DataFrame(entries, columns=["page_id", "archive", "frame", "offset", "length"], dtype=object)
            waiting, entries, size = [], [], 0
            return done

        for batch in batches:
            for own, page, url, body, digest, stored_name, stored_page in batch.itertuples(index=False):
                if bundle is None:
                    name = f"{folder}/pages-{task:05d}-{number:03d}.warc.zst"
                    bundle, number = Bundle(name), number + 1
                page_id = int(page) if pd.notna(page) else None
                stored = (stored_name, int(stored_page) if pd.notna(stored_page) else None) if pd.notna(stored_name) else None
                data = record(own, page_id, url, stored, digest, len(body), body)
                entries.append((page_id, name, len(bundle.frames), size, len(data)))
                waiting.append(data)
                size += len(data)
                if size >= FRAME_BYTES:
                    yield flush()
                    if bundle.size >= ARCHIVE_BYTES:
                        bundle.close()
                        bundle = None
        if bundle is not None:
            if waiting:
                yield flush()
            bundle.close()

    return saved(rows.mapInPandas(write, INDEX_TYPE))


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` names, read from their archives. A frame is
    unpacked once for all its records."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, wanted in batch.groupby("archive"):
                store, path = fs.FileSystem.from_uri(archive)
                with store.open_input_file(path) as file:
                    places = frame_places(file, file.size())
                    for frame, rows in wanted.groupby("frame"):
                        file.seek(places[frame][0])
                        data = zstandard.ZstdDecompressor().decompress(file.read(places[frame][1]))
                        yield pd.DataFrame([parse(data[o:o + n]) for o, n in zip(rows["offset"], rows["length"], strict=True)], dtype=object)

    together = index.repartition("archive", "frame").sortWithinPartitions("archive", "frame")
    return together.mapInPandas(read, RECORD_TYPE)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read all archives back, and describe the records.
    Payload digests of stored records are computed anew from what was read."""
    place = F.concat_ws(":", "_metadata.file_path", "_metadata.row_index")
    index = write_archives(spark.read.parquet(table_path(data_dir, "pages")), work_path(spark, "archives"), place)
    read = read_records(index)
    return read.select("page_id", "payload_bytes", F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")
