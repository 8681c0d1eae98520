"""Web archives and a merged index of their captures.

Pages are written as gzip-compressed WARC files; a page whose payload another
record already holds becomes a revisit of it. Each record is a gzip member of its
own, so one capture can be fetched by its offset and length. Reading an archive gives its
captures as a locally sorted run. The runs are dealt out by ranges of URL key,
time and record, and each task merges its runs with a loser tree, keeping long
ones on disk. The result is one index in global order, the history of every URL.
"""

from __future__ import annotations

import hashlib
import tempfile
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagoon.llm.tables import join_totals
from lagoon.session import work_folder

END = "\r\n\r\n"
CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, record_type string, "
    "refers_to long, payload_digest string, payload_bytes long, archive string, archive_offset long, archive_length long"
)
ORDER = ("url_key", "captured_at", "page_id", "archive_offset")


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top domain down, then path and query; no scheme, ``www`` or fragment."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host, port = parts.hostname or "", f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:
        return (url or "").lower()
    labels = host.removeprefix("www.").split(".")
    return f"{','.join(reversed(labels))}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def write_archives(pages: DataFrame, path: str, least_revisit: int = 100) -> None:
    """Write one WARC record per page to gzip-compressed archives in ``path``, a folder that does not exist yet.

    ``pages`` has ``page_id``, ``url``, ``payload`` (text, null: empty) and
    ``captured_at`` (timestamp). Of equal payloads with at least
    ``least_revisit`` bytes, the smallest ``page_id`` keeps the payload; the
    others become revisit records that name it. Rows with the same ``page_id``
    and payload are all responses. Null ids keep their payload. An empty table
    gives no archives.
    """
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "captured_at", payload.alias("payload"))
    digests = pages.select("page_id", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("n"))
    digests = digests.where(f"n >= {least_revisit}")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    revisits = join_totals(digests, firsts, "digest").where("page_id > first").select("page_id", "first").distinct()
    packed = pages.join(revisits, "page_id", "left").select(_record()).mapInArrow(_pack, "member binary")
    # the text writer puts bytes down as they are; its separator is the last byte of each record
    packed.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress each record, followed by an empty member, whose last byte is always zero and is left to the writer."""

    def member(content: bytes) -> bytes:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(content) + packer.flush()

    tail = member(b"")[:-1]
    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            records = batch["value"].slice(at, 100).to_pylist()
            members = [member((record + END).encode("utf-8", "surrogatepass")) + tail for record in records]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def _utc(time: str) -> Column:
    """A timestamp as text in UTC, whatever the session's time zone."""
    seconds = F.unix_seconds(F.col(time))
    part = lambda unit, size: F.lpad((F.pmod(seconds, F.lit(unit * size)) / unit).cast("int").cast("string"), 2, "0")
    day = F.date_format(F.date_from_unix_date(F.floor(seconds / 86400).cast("int")), "yyyy-MM-dd")
    return F.concat(day, F.lit("T"), part(3600, 24), F.lit(":"), part(60, 60), F.lit(":"), part(1, 60), F.lit("Z"))


def _record() -> Column:
    """A WARC record without its closing blank lines."""
    again = F.col("first").isNotNull()
    size = F.octet_length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit(END))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    name = lambda id: F.concat(F.lit("<urn:page:"), id, F.lit(">"))
    fields = [
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", name(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        ("WARC-Date", _utc("captured_at")),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.sha2("payload", 256))),
        ("WARC-Refers-To", F.when(again, name(F.col("first")))),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block)),
    ]
    lines = [F.concat(F.lit(f"{key}: "), value) for key, value in fields]  # a null value leaves its line out
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(END), block).alias("value")


def members(packed: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Offset, length and content of every record of an archive."""
    at = 0
    while at < len(packed):
        unpack, start, parts = zlib.decompressobj(31), at, []
        while not unpack.eof:
            piece = packed[at : at + 65536]
            if not piece:
                raise ValueError("the archive ends within a record")
            parts.append(unpack.decompress(piece))
            at += len(piece) - len(unpack.unused_data)
        if content := b"".join(parts):  # else it only closes the record before
            yield start, at - start, content


def captures(archive: str, packed: memoryview) -> list[tuple]:
    """The captures of one archive, sorted; payloads are checked against their digests."""
    found = []
    for offset, length, content in members(packed):
        head, _, rest = content.partition(END.encode())
        lines = head.decode("utf-8", "surrogateescape").split("\r\n")
        field = dict(line.split(": ", 1) for line in lines[1:])
        block = rest[: int(field["Content-Length"])]
        http, _, payload = block.partition(END.encode())
        digest = field["WARC-Payload-Digest"].removeprefix("sha256:")
        if field["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(f"a payload of {archive} does not match its digest")
        number = lambda key: int(field[key][10:-1]) if field.get(key, "<urn:page:>") != "<urn:page:>" else None
        url = field.get("WARC-Target-URI")
        size = int(http.rpartition(b"Content-Length: ")[2])
        found.append(
            (url_key(url), field.get("WARC-Date", ""), number("WARC-Record-ID"), url, field["WARC-Type"],
             number("WARC-Refers-To"), digest, size, archive, offset, length)
        )
    return sorted(found, key=_key)


def _key(capture: tuple) -> tuple:
    return capture[0].encode("utf-8", "surrogateescape"), capture[1], -1 if capture[2] is None else capture[2], capture[9]


def merge_runs(runs: list[Iterable], key=lambda row: row) -> Iterator:
    """Merge sorted runs with a loser tree: each step replays one leaf's path, about log2(runs) comparisons."""
    runs = [iter(run) for run in runs]
    k = len(runs)
    if not k:
        return

    def pull(i: int) -> tuple:
        row = next(runs[i], None)
        return (1, i, 0, None) if row is None else (0, key(row), i, row)  # an ended run loses against all others

    leaves = [pull(i) for i in range(k)]
    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if leaves[a][:3] <= leaves[b][:3] else (b, a)
    best = winners[1] if k > 1 else 0
    while not leaves[best][0]:
        yield leaves[best][3]
        leaves[best] = pull(best)
        node = (best + k) // 2
        while node:
            if leaves[losers[node]][:3] < leaves[best][:3]:
                losers[node], best = best, losers[node]
            node //= 2


def _merged(rows: Iterable[tuple], schema: pa.Schema, in_memory: int) -> Iterator[tuple]:
    """Merge rows that come as sorted runs one after the other; runs beyond ``in_memory`` rows wait on disk."""
    with tempfile.TemporaryDirectory() as folder:
        runs, held, files = [], 0, []

        def spilled(path: str) -> Iterator[tuple]:
            with pa.ipc.open_stream(path) as reader:
                for batch in reader:
                    yield from zip(*(column.to_pylist() for column in batch.columns))

        def spill() -> None:
            path = f"{folder}/{len(files)}"
            with pa.ipc.new_stream(path, schema) as writer:
                for batch in _batches(merge_runs(runs, _key), schema):
                    writer.write_batch(batch)
            files.append(path)
            runs.clear()

        last = None
        for row in rows:
            now = _key(row)
            if last is None or now < last or held >= in_memory:
                if held >= in_memory:
                    spill()
                    held = 0
                runs.append([])
            runs[-1].append(row)
            last, held = now, held + 1
        yield from merge_runs([*runs, *map(spilled, files)], _key)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    block = []
    for row in rows:
        block.append(row)
        if len(block) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)
            block = []
    if block:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*block), schema)], schema=schema)


def capture_index(spark: SparkSession, archives: str, runs: str, in_memory: int = 200_000) -> DataFrame:
    """The captures of all archives in order of URL key, time and page.

    ``archives`` is a folder that :func:`write_archives` wrote; ``runs`` is a
    new folder for the sorted run of each archive. A task of the merge holds
    about ``in_memory`` captures at once. Rows are in global order across the
    partitions of the result. ``archive_offset`` and ``archive_length`` say
    where a capture's record lies, as gzip-compressed bytes. Repeated pages are
    captures of their own, and a null ``page_id`` comes first among equals. No
    archives give an empty index.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(CAPTURE))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                yield from _batches(iter(captures(path.rpartition("/")[2], memoryview(content.as_buffer()))), schema)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from _batches(_merged(rows, schema, in_memory), schema)

    files = spark.read.format("binaryFile").load(archives).select("path", "content")
    files.mapInArrow(read, CAPTURE).write.parquet(runs)
    return spark.read.schema(CAPTURE).parquet(runs).repartitionByRange(*ORDER).mapInArrow(merge, CAPTURE)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the pages table in a new folder of the shared work area and return the index of its captures.

    The table has no capture times; pages count as captured one second apart, in order of ``page_id``.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet")
    time = F.timestamp_seconds(F.col("page_id") + 1_700_000_000)
    folder = work_folder(spark, "archives")
    write_archives(pages.select("page_id", "url", F.col("html").alias("payload"), time.alias("captured_at")), f"{folder}/warc")
    index = capture_index(spark, f"{folder}/warc", f"{folder}/runs")
    first = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return index.select(*first, "url_key", "captured_at", "url", "archive", "archive_offset", "archive_length")
