"""Landing hourly archives from the archive host into the lake, and mending them there.

The slots of a date range are spread over a fixed number of partitions (which
bounds concurrent requests to the host).  Tasks look up which of their paths
exist in the lake, then fetch the missing ones and copy the bytes unchanged.  A file is written under a hidden
temporary name in its day folder and renamed when complete, so a partial
file is never visible under its lake name, and a retried task simply writes
it again.  Status rows are checkpointed once, so the copy runs once however
often the result is read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourlake.session import ensure_checkpoint_dir
from hourlake.sources.lake import hourly_manifest

CHUNK = 8 * 1024 * 1024

# fetch(url) -> (http_status, readable) where readable has .read(n), or None.
Fetch = Callable[[str], tuple]


def url_fetch(url: str, headers: dict[str, str] | None = None):
    """Open a URL (http, https or file).  A missing file or HTTP 404 is 404.

    Some hosts refuse clients that do not name themselves; pass
    ``functools.partial(url_fetch, headers={"User-Agent": ...})`` as `fetch`.
    """
    import urllib.error
    import urllib.request

    try:
        resp = urllib.request.urlopen(urllib.request.Request(url, headers=headers or {}), timeout=600)
    except urllib.error.HTTPError as err:
        return err.code, None
    except urllib.error.URLError as err:
        if url.startswith("file:") and isinstance(err.reason, FileNotFoundError):
            return 404, None
        raise
    return getattr(resp, "status", None) or 200, resp


def announced_size(body) -> int | None:
    """The length that the host gave for a response, if it gave one."""
    length = getattr(body, "headers", None) and body.headers.get("Content-Length")
    return int(length) if length else None


class GzipCheck:
    """Tells whether the bytes fed to it are one or more complete gzip members."""

    def __init__(self):
        self._member, self._broken = None, False

    def feed(self, data: bytes) -> None:
        # Small parts, as each can grow a thousandfold.
        for at in range(0, len(data), 1 << 16):
            part = data[at : at + (1 << 16)]
            while part and not self._broken:
                if self._member is None or self._member.eof:
                    # Zeros may follow a member, as padding.
                    part = part.lstrip(b"\0") if self._member else part
                    if not part:
                        break
                    self._member = zlib.decompressobj(31)
                try:
                    self._member.decompress(part)
                except zlib.error:
                    self._broken = True
                part = self._member.unused_data

    @property
    def complete(self) -> bool:
        return not self._broken and self._member is not None and self._member.eof


def qualified_root(spark: SparkSession, lake_root: str) -> str:
    """One address of the lake for driver and executors, resolved as Spark's own scans do."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(lake_root)
    hadoop_fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return hadoop_fs.makeQualified(path).toString().rstrip("/")


def _store(root: str) -> tuple:
    """The lake's file system and its path there, for use in a task."""
    import pyarrow.fs as pafs

    if root.startswith("file:"):
        return pafs.LocalFileSystem(), os.path.abspath(root.removeprefix("file:"))
    # PyArrow knows Hadoop's s3a scheme as s3.
    return pafs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))


def fetch_archive(fs, opener: Fetch, url: str, final: str, check: GzipCheck | None = None) -> bool:
    """Copy a file from the host to its place once it is complete; False if the host has none.

    Any answer but 200 and 404, and a response that ends early, is an error.
    With a check, so is a file that does not pass it.
    """
    code, body = opener(url)
    if code == 404:
        return False
    if code != 200:
        raise RuntimeError(f"archive host answered {code} for {url}")
    folder, name = final.rsplit("/", 1)
    fs.create_dir(folder, recursive=True)
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    expected, written = announced_size(body), 0
    try:
        with fs.open_output_stream(tmp) as out:
            while chunk := body.read(CHUNK):
                out.write(chunk)
                written += len(chunk)
                if check:
                    check.feed(chunk)
        if expected not in (None, written):
            raise RuntimeError(f"{url} ended after {written} of {expected} bytes")
        if check and not check.complete:
            raise RuntimeError(f"{url} is not a complete gzip file on the host either")
        fs.move(tmp, final)
    except BaseException:
        if fs.get_file_info(tmp).is_file:
            fs.delete_file(tmp)
        raise
    finally:
        if hasattr(body, "close"):
            body.close()
    return True


def _each_slot(slots: DataFrame, root: str, parallelism: int, judge: Callable) -> DataFrame:
    """Add a ``status`` to every slot, given by ``judge(file system, path, url)`` in tasks.

    The result is checkpointed: it stays the same however often it is read and
    whichever executors are lost later.
    """

    def run(batches):
        fs, base = _store(root)
        for pdf in batches:
            yield pdf.assign(status=[judge(fs, f"{base}/{rel}", url) for rel, url in zip(pdf["rel_path"], pdf["url"])])

    ensure_checkpoint_dir(slots.sparkSession)
    columns = "date date, hour bigint, rel_path string, url string, status string"
    slots = slots.select("date", "hour", "rel_path", "url").repartition(max(1, parallelism))
    return slots.mapInPandas(run, columns).checkpoint(eager=True)


def land_archives(
    spark: SparkSession,
    start,
    end,
    base_url: str,
    lake_root: str,
    fetch: Fetch | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """Copy each missing hourly archive of [start, end] into the lake.

    One row per slot: 'exists' when its lake path is already present (it is
    never fetched again), 'uploaded' when fetched and written, 'not_found'
    when the host answers 404.  Any other answer, or a response that ends before
    its announced length, fails the run; files landed before the failure stay,
    and a rerun skips them.  Tasks look up the range's paths themselves, so the
    size of the lake does not matter.
    """
    opener, root = fetch or url_fetch, qualified_root(spark, lake_root)

    def look_up(fs, path: str, url: str) -> str:
        return "exists" if fs.get_file_info(path).is_file else "missing"

    def copy(fs, path: str, url: str) -> str:
        return "uploaded" if fetch_archive(fs, opener, url, path) else "not_found"

    # What is missing is settled before anything is fetched, so that a repeated task reports the same.
    slots = _each_slot(hourly_manifest(spark, start, end, base_url), root, parallelism, look_up)
    fetched = _each_slot(slots.where("status = 'missing'"), root, parallelism, copy)
    return slots.where("status = 'exists'").unionByName(fetched).drop("url")


def refetch_damaged_archives(
    spark: SparkSession,
    start,
    end,
    base_url: str,
    lake_root: str,
    fetch: Fetch | None = None,
    parallelism: int = 8,
) -> DataFrame:
    """Replace the lake files of [start, end] that are not complete gzip files.

    Landing skips them, because they exist.  One row per damaged file: 'replaced' by the
    host's copy, or 'not_found' when the host answers 404, in which case the file stays
    as it is.  Any other answer fails the run.  A complete file without lines is sound.
    Sound files are only read, and missing ones are left to landing.
    """
    opener, root = fetch or url_fetch, qualified_root(spark, lake_root)

    def inspect(fs, path: str, url: str) -> str:
        if not fs.get_file_info(path).is_file:
            return "missing"
        check = GzipCheck()
        with fs.open_input_stream(path, compression=None) as data:
            while chunk := data.read(CHUNK):
                check.feed(chunk)
        return "sound" if check.complete else "damaged"

    def replace(fs, path: str, url: str) -> str:
        return "replaced" if fetch_archive(fs, opener, url, path, GzipCheck()) else "not_found"

    slots = _each_slot(hourly_manifest(spark, start, end, base_url), root, parallelism, inspect)
    return _each_slot(slots.where("status = 'damaged'"), root, parallelism, replace).drop("url")
