"""Write pages to WARC archives with payload deduplication, and read archives while skipping corrupt data.

Tasks stream the files directly, so a folder must be on a file system that both Spark and pyarrow can access.
"""

import base64
import gzip
import logging
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import or_else, sum_or_zero
from tillwise.llm.rows import map_rows
from tillwise.llm.tables import read_corpus_table
from tillwise.llm.warc_format import Gap, encode_record, scan_records
from tillwise.operators.joins import salted_join
from tillwise.session import shuffle_partitions
from tillwise.sources import files
from tillwise.sources.scratch import materialize, materialize_with_metrics, new_folder

log = logging.getLogger(__name__)

_PAGE_URN_PREFIX = "<urn:tillwise:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "refers_to": "warc-refers-to",
}
_ENTRY_SCHEMA = f"file string, start long, end long, damage string, {' string, '.join(_FIELDS)} string, payload binary"


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read the archives back and return the record metadata for each page."""
    folder = archive_dir or new_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), folder)

    def extract_page_id(record_id_col: str) -> Column:
        return F.regexp_extract(
            record_id_col, rf"^{_PAGE_URN_PREFIX}(-?\d+):", 1
        ).try_cast("long")

    return index_records(scan_archives(spark, folder)).select(
        extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to").alias("refers_to"),
    )


def write_archives(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 1000, compress: bool = True
) -> DataFrame:
    """Write one record per row of ``pages (page_id, url, html)`` to a folder and return ``(file, records)``.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id becomes the response record and the others become revisit records.
    A page with a null id is always a response, and duplicate rows produce duplicate records. URLs are
    percent-encoded and default to ``about:blank``. Other columns are ignored. Each task writes one temporary file
    and renames it on completion, so task retries are idempotent.
    """
    file_system, folder_path = files.resolve_path(pages.sparkSession, folder)
    if files.glob_exists(pages.sparkSession, f"{folder}/*.warc*"):
        raise FileExistsError(f"{folder} already holds archives")
    file_system.mkdirs(folder_path)

    payload = or_else("html", "").cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    candidates = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    canonical_pages = candidates.groupBy("digest").agg(F.max("page_id").alias("holder"))
    revisits = salted_join(candidates, canonical_pages, ["digest"], ["page_id"]).filter(
        "page_id != holder"
    )
    pages_to_write = hashed_pages.join(
        materialize(revisits.distinct()), ["page_id", "digest"], "left"
    )

    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_file,
        folder=file_system.makeQualified(folder_path).toString(),
        date=date,
        compress=compress,
    )
    return materialize(pages_to_write.mapInArrow(write, "file string, records long"))


def scan_archives(
    spark: SparkSession,
    folder: str,
    max_record_bytes: int = 1 << 28,
    split_bytes: int = 1 << 31,
) -> DataFrame:
    """Return every record and quarantined gap in a folder's ``.warc`` and ``.warc.gz`` files.

    Each row has its ``file`` and byte range ``start`` to ``end``. For a gap, ``damage`` names the failed check;
    for a record it is null and ``record_id, record_type, url, date, refers_to, payload`` are set. Only records that
    overlap corrupt bytes are lost. An empty file or folder yields no rows. A file larger than ``split_bytes`` is
    split across tasks at record boundaries, which requires a second pass over it.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    read = partial(_read_split, max_bytes=max_record_bytes)
    splits = listing.filter(F.col("length") <= split_bytes).selectExpr(
        "path", "0L AS begin", "length AS stop"
    )
    large_files = listing.filter(F.col("length") > split_bytes).select("path", "length")
    return map_rows(
        (
            splits
            if large_files.isEmpty()
            else splits.unionByName(_split_files(large_files, read, split_bytes))
        ),
        read,
        _ENTRY_SCHEMA,
    )


def split_records_and_gaps(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split scan results into records and gaps ``(file, start, end, damage)`` in one pass. Warn if there are gaps."""
    is_gap = F.isnotnull("damage")
    lost_bytes = sum_or_zero(F.when(is_gap, F.col("end") - F.col("start")))
    scanned, metrics = materialize_with_metrics(
        entries, gaps=F.count_if(is_gap), lost=lost_bytes
    )
    if metrics["gaps"]:
        log.warning(
            "Quarantined %d bytes of the archives in %d gaps.",
            metrics["lost"],
            metrics["gaps"],
        )
    return scanned.filter(~is_gap).drop("damage"), scanned.filter(is_gap).select(
        "file", "start", "end", "damage"
    )


def index_records(entries: DataFrame) -> DataFrame:
    """Return scanned records with ``payload_bytes`` and the hex SHA-1 ``payload_digest`` in place of the payload.

    A revisit record takes both values from the response it refers to, or nulls if that response is missing.
    """
    payload_size = F.length("payload").cast("long")
    content = F.struct(
        payload_size.alias("payload_bytes"), F.sha1("payload").alias("payload_digest")
    )
    records, _ = split_records_and_gaps(
        entries.withColumn("content", content).drop("payload")
    )
    is_revisit = F.col("record_type") == "revisit"
    originals = records.filter(~is_revisit)
    lookup = originals.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min("content").alias("content")
    )
    revisits = salted_join(
        records.filter(is_revisit).drop("content"),
        lookup,
        ["refers_to"],
        ["file", "start"],
        "left",
    )
    return originals.unionByName(revisits).select("*", "content.*").drop("content")


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_system, directory = _resolve_filesystem(folder)
    file_name = (
        f"pages-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    )
    temp_path = f"{directory}/_draft-{uuid4().hex}"
    record_count = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for batch in chain([first_batch], batches):
            record_count += len(batch)
            for page in batch.to_struct_array():
                record = _encode_page(page.as_py(), date)
                stream.write(
                    gzip.compress(record, compresslevel=4, mtime=0)
                    if compress
                    else record
                )
    if file_system.get_file_info(f"{directory}/{file_name}").is_file:
        file_system.delete_file(temp_path)
    else:
        file_system.move(temp_path, f"{directory}/{file_name}")
    yield pa.record_batch(
        {"file": [f"{folder}/{file_name}"], "records": [record_count]}
    )


def _encode_page(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"{_PAGE_URN_PREFIX}{page['page_id']}:{page['digest'][:16]}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_header %= len(page["payload"])
    if page["holder"] is None:
        return encode_record(fields, http_header + page["payload"])
    original_id = f"{_PAGE_URN_PREFIX}{page['holder']}:{page['digest'][:16]}>"
    fields |= {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
    }
    return encode_record(fields, http_header)


def _split_files(
    listing: DataFrame, read: Callable[[dict], Iterator[dict]], split_bytes: int
) -> DataFrame:
    """Divide files ``(path, length)`` into splits ``(path, begin, stop)``, each starting where the previous ones end.

    Starting at the first record after a split offset is unsafe, as it may belong to an archive nested in a payload.
    """

    def find_end_offset(split: dict) -> Iterator[dict]:
        yield split | {"reach": max(entry["end"] for entry in read(split))}

    def repartition_splits(df: DataFrame) -> DataFrame:
        return df.repartition(shuffle_partitions(df.sparkSession), "path", "stop")

    start_offsets = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    ranges = listing.select("path", start_offsets.alias("begin")).withColumn(
        "stop", F.col("begin") + split_bytes
    )
    split_ends = materialize(
        map_rows(
            repartition_splits(ranges),
            find_end_offset,
            "path string, stop long, reach long",
        )
    )
    preceding_splits = (
        Window.partitionBy("path")
        .orderBy("stop")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits = split_ends.select(
        "path", or_else(F.max("reach").over(preceding_splits), 0).alias("begin"), "stop"
    )
    return repartition_splits(splits.filter(F.col("begin") < F.col("stop")))


def _read_split(part: dict, max_bytes: int) -> Iterator[dict]:
    file_system, path = _resolve_filesystem(part["path"])
    with file_system.open_input_file(path) as file:
        for entry in scan_records(
            file.read_at, file.size(), max_bytes, part["begin"], part["stop"]
        ):
            row = {"file": part["path"], "start": entry.start, "end": entry.end}
            if isinstance(entry, Gap):
                yield row | {"damage": entry.damage}
            else:
                header_values = {
                    name: entry.fields.get(field) for name, field in _FIELDS.items()
                }
                yield row | header_values | {"payload": entry.payload}


def _resolve_filesystem(hadoop_path: str) -> tuple[fs.FileSystem, str]:
    """Return the pyarrow file system and path for a Hadoop path, which is unescaped and uses ``s3a`` for S3."""
    scheme, _, path = hadoop_path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, '/:@')}"
    )
