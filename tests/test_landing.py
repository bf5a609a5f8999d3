import gzip
import os

import pytest

from hourlake.session import local_path, new_work_dir
from hourlake.sources.landing import GzipCheck, land_archives, refetch_damaged_archives


def test_land_with_file_urls(spark):
    host = local_path(new_work_dir(spark, "host"))
    lake = new_work_dir(spark, "lake")
    # Archive contents made up for this test; hour 3 is missing on the host.
    for hour in (1, 2):
        with open(os.path.join(host, f"2026-01-02-{hour}.json.gz"), "wb") as fh:
            fh.write(gzip.compress(f'{{"id":"{hour}"}}\n'.encode()))
    os.makedirs(os.path.join(local_path(lake), "year=2026/month=01/day=02"))
    with open(os.path.join(local_path(lake), "year=2026/month=01/day=02/2.json.gz"), "wb"):
        pass
    rows = land_archives(spark, "2026-01-02", "2026-01-02", "file://" + host, lake).collect()
    status = {r.hour: r.status for r in rows}
    assert len(status) == 24
    assert status[1] == "uploaded" and status[2] == "exists" and status[3] == "not_found"
    with open(os.path.join(host, "2026-01-02-1.json.gz"), "rb") as a, \
            open(os.path.join(local_path(lake), "year=2026/month=01/day=02/1.json.gz"), "rb") as b:
        assert a.read() == b.read()
    assert os.path.getsize(os.path.join(local_path(lake), "year=2026/month=01/day=02/2.json.gz")) == 0


class Response:
    """An answer made up for this test that announces more than it sends."""

    headers = {"Content-Length": "100000"}

    def __init__(self):
        self.parts = [b"0123456789", b""]

    def read(self, size):
        return self.parts.pop(0)


def test_a_truncated_download_fails_and_leaves_nothing(spark):
    lake = new_work_dir(spark, "lake")
    with pytest.raises(Exception, match="ended after 10 of 100000 bytes"):
        land_archives(spark, "2026-01-02", "2026-01-02", "http://host.example", lake, lambda url: (200, Response()))
    assert not [name for _, _, names in os.walk(local_path(lake)) for name in names]


def test_gzip_check():
    whole = gzip.compress(b"x" * 300_000) + gzip.compress(b"")
    for data, complete in [
        (whole, True), (whole + b"\0" * 9, True), (gzip.compress(b""), True), (b"", False), (whole[:-1], False),
        (whole[: len(whole) // 2], False), (whole + b"more", False), (b"plain text", False), (b"\0\0", False),
        (whole[:30] + b"?" + whole[31:], False),
    ]:
        for step in (7, 1 << 20):
            check = GzipCheck()
            for at in range(0, len(data), step):
                check.feed(data[at : at + step])
            assert check.complete == complete, (data[:20], step)


def test_damaged_files_are_replaced(spark):
    host, lake = (local_path(new_work_dir(spark, name)) for name in ("host", "lake"))
    day = os.path.join(lake, "year=2026/month=01/day=02")
    os.makedirs(day)
    # Archive contents made up for this test; hours 4 and 5 are missing on the host.
    files = {hour: gzip.compress(f'{{"id":"{hour}"}}\n'.encode()) for hour in range(8)}
    for hour in (0, 1, 2, 3, 6):
        with open(os.path.join(host, f"2026-01-02-{hour}.json.gz"), "wb") as fh:
            fh.write(files[hour])
    older = gzip.compress(b"")
    before = {0: b"", 1: files[1][:12], 2: older, 3: files[3], 4: b"", 5: older}
    for hour, data in before.items():
        with open(os.path.join(day, f"{hour}.json.gz"), "wb") as fh:
            fh.write(data)
    run = lambda: {r.hour: r.status for r in refetch_damaged_archives(spark, "2026-01-02", "2026-01-02", "file://" + host, lake).collect()}
    assert run() == {0: "replaced", 1: "replaced", 4: "not_found"}
    read = lambda name: open(os.path.join(day, name), "rb").read()
    assert {name: read(name) for name in os.listdir(day)} == {
        f"{hour}.json.gz": data for hour, data in {**before, 0: files[0], 1: files[1]}.items()
    }
    assert run() == {4: "not_found"}
    with pytest.raises(Exception, match="answered 500"):
        refetch_damaged_archives(spark, "2026-01-02", "2026-01-02", "http://host.example", lake, lambda url: (500, None))
