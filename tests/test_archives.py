"""Tests for streaming lines from archives. All test data, including the corrupt archives, is synthetic."""

import io
import tarfile
import tracemalloc
import zipfile
from pathlib import Path

import pytest
from pyspark.sql.functions import substring_index

from millwright.sources.archives import archive_lines, read_archive_lines
from tests.support import assert_same_rows


def pack(path: Path, **members: bytes) -> Path:
    if path.suffix == ".zip":
        with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, content in members.items():
                archive.writestr(name, content)
        return path
    with tarfile.open(path, "w:gz", compresslevel=1) as archive:
        for name, content in members.items():
            member = tarfile.TarInfo(name)
            member.size = len(content)
            archive.addfile(member, io.BytesIO(content))
    return path


@pytest.mark.parametrize("suffix", [".zip", ".tgz"])
def test_peak_memory_is_independent_of_member_size(tmp_path, suffix):
    def measure_peak_bytes(num_lines: int) -> int:
        with pack(
            tmp_path / f"{num_lines}{suffix}",
            rows=("é" * 500 + "\r\n").encode() * num_lines,
        ).open("rb") as source:
            tracemalloc.start()
            try:
                assert sum(len(batch) for batch in archive_lines(source)) == num_lines
                return tracemalloc.get_traced_memory()[1]
            finally:
                tracemalloc.stop()

    assert measure_peak_bytes(120_000) < 1.2 * measure_peak_bytes(12_000) < 30_000_000


def test_lines_and_line_numbers_are_preserved_across_chunk_boundaries(spark, tmp_path):
    pack(
        tmp_path / "long.tgz",
        rows="".join(f"é{i}\r\n" for i in range(400_000)).encode(),
    )
    lines = read_archive_lines(spark, str(tmp_path))
    assert lines.selectExpr("count(*)", "count_if(line = 'é' || line_no)").first() == (
        400_000,
        400_000,
    )


def test_corrupt_member_invalidates_entire_archive(spark, tmp_path):
    numbers = "\n".join(map(str, range(300_000))).encode()
    pack(tmp_path / "good one.zip", a=b"x\ry\r\n\nlast", empty=b"")
    pack(tmp_path / "undecodable.zip", a=b"fine", b=numbers + b"\xff")
    truncated_path = pack(tmp_path / "cut.tgz", a=b"fine", b=numbers)
    truncated_path.write_bytes(truncated_path.read_bytes()[:-2000])
    lines = read_archive_lines(spark, f"{tmp_path}/*").withColumn(
        "archive", substring_index("archive", "/", -1)
    )
    valid_rows = [
        ("good%20one.zip", "a", line_no, line, True)
        for line_no, line in enumerate(["x\ry", "", "last"])
    ]
    assert_same_rows(
        lines,
        valid_rows
        + [(name, None, None, None, False) for name in ("undecodable.zip", "cut.tgz")],
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_archive_lines(spark, str(tmp_path)).isEmpty()
