"""Tests for single files written by executors: file names, compression formats and fault tolerance.

The ids and the corrupt archives are synthetic test data.
"""

import bz2
import gzip
import io
import lzma
import os
import shutil
import subprocess
import tarfile
import zipfile
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pandas as pd
import pyarrow.csv
import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, spark_partition_id

from tests.comparing import collect_sorted_rows
from tests.new_session import run_in_new_session
from textvane.errors import InputError
from textvane.execution import create_small_df
from textvane.plans.blend import blend_files
from textvane.plans.classify import classify
from textvane.queries import blends
from textvane.sources import text_scans
from textvane.sources.compression import CompressedMember, as_stream, codec_of
from textvane.sources.filesystem import Location
from textvane.sources.lines import read_raw_lines, read_lines
from textvane.sources.predictions import (
    read_written_predictions,
    write_prediction_files,
    write_predictions,
)
from textvane.sources.single_files import write_single_files

SCHEMA = "file_name string, line_no long, id string, sentiment double"
VALID_FILE_NAMES = [
    "run 12:30.csv",
    "run.csv.gz",
    "run.zip",
    "run.snappy",
    "_SUCCESS",
    "a[1]*{x,y}?\\.csv",
    "%41 + #é\n.csv",
    "file_name=x%.csv",
    "file_name=y.csv",
    "n" * 250,
]


def extract_zip(data):
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        (name,) = archive.namelist()
        return archive.read(name)


def create_zip(*contents, method=zipfile.ZIP_DEFLATED, **options):
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", method) as archive:
        for index, content in enumerate(contents):
            with archive.open(f"{index}.csv", "w", **options) as entry:
                entry.write(content)
    return buffer.getvalue()


def extract_tar(data):
    with tarfile.open(fileobj=io.BytesIO(data)) as archive:
        (entry,) = archive.getmembers()
        return archive.extractfile(entry).read()


def create_tar(*contents, packing=""):
    with tarfile.open(fileobj=(buffer := io.BytesIO()), mode=f"w:{packing}") as archive:
        dir_entry = tarfile.TarInfo("runs")
        dir_entry.type = tarfile.DIRTYPE
        archive.addfile(dir_entry)
        for index, content in enumerate(contents):
            entry = tarfile.TarInfo(f"runs/{index}.csv")
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


SEAMED = (".gz", ".xz", ".zst")
TARS = (".tar", ".tar.gz", ".tar.bz2", ".tar.xz")
DECOMPRESSORS = {
    "": bytes,
    ".gz": gzip.decompress,
    ".bz2": bz2.decompress,
    ".xz": lzma.decompress,
    ".zip": extract_zip,
}
DECOMPRESSORS |= {
    ".zst": lambda data: zstandard.open(io.BytesIO(data)).read()
} | dict.fromkeys(TARS, extract_tar)
DECOMPRESS_COMMANDS = {
    "": ["cat"],
    ".gz": ["gzip", "-dc"],
    ".bz2": ["bzip2", "-dc"],
    ".xz": ["xz", "-dc"],
    ".zip": ["unzip", "-p"],
}
DECOMPRESS_COMMANDS |= {".zst": ["zstd", "-dc"]} | dict.fromkeys(TARS, ["tar", "-xOf"])


def numbered(spark, n):
    return spark.range(n).selectExpr(
        f"(id * 7) % {n} AS line_no",
        "string(line_no) AS id",
        "line_no / 8 AS sentiment",
    )


def test_writer_queries_write_plain_text_for_any_valid_file_name(
    spark, tmp_path, monkeypatch
):
    rows = sorted(
        (name, n, f"r{n}", n / 3) for name in VALID_FILE_NAMES for n in (1, 2)
    )
    create_small_df(spark, rows, SCHEMA).write.parquet(
        f"{tmp_path}/submission_rows.parquet"
    )
    monkeypatch.setattr(
        blends, "scratch_folder", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    assert collect_sorted_rows(blends.write_predictions(spark, str(tmp_path))) == rows
    assert (
        collect_sorted_rows(
            blends.publish_prediction_files(spark, str(tmp_path))
            .where("row_no > 0")
            .drop("record")
        )
        == rows
    )
    contents_by_name = {
        file.name: file.read_text() for file in (tmp_path / "published").iterdir()
    }
    assert contents_by_name == dict.fromkeys(
        VALID_FILE_NAMES, f"id,sentiment\nr1,{1 / 3}\nr2,{2 / 3}\n"
    )


@pytest.fixture(scope="module")
def in_every_format(spark, tmp_path_factory):
    """Return a directory with a multi-member file and a header-only file in each format."""
    output_dir = tmp_path_factory.mktemp("formats")
    lines_df = numbered(spark, 5000).withColumn(
        "file_name", explode(lit([f"full{suffix}" for suffix in DECOMPRESSORS]))
    )
    file_names = {
        name + suffix: name + suffix
        for name in ("full", "bare")
        for suffix in DECOMPRESSORS
    }
    write_single_files(
        lines_df.withColumnRenamed("id", "line"),
        str(output_dir),
        file_names,
        "né",
        member_bytes=1000,
    )
    return output_dir


@pytest.mark.parametrize("suffix", DECOMPRESSORS)
def test_concatenated_members_decompress_with_standard_tools(in_every_format, suffix):
    for name, n_lines in (("full", 5000), ("bare", 0)):
        file = in_every_format / (name + suffix)
        expected = "".join(f"{line}\n" for line in ["né", *range(n_lines)])
        assert DECOMPRESSORS[suffix](file.read_bytes()).decode() == expected
        if shutil.which(DECOMPRESS_COMMANDS[suffix][0]):
            process = subprocess.run(
                [*DECOMPRESS_COMMANDS[suffix], file], capture_output=True, check=True
            )
            assert (process.stdout.decode(), process.stderr) == (expected, b"")


def test_every_format_round_trips_with_small_splits(spark, in_every_format, configure):
    configure("spark.sql.files.maxPartitionBytes", "1500")
    lines = list(enumerate(["né", *map(str, range(5000))], 1))
    expected = [(f"full{suffix}", *line) for suffix in DECOMPRESSORS for line in lines]
    expected += [(f"bare{suffix}", *lines[0]) for suffix in DECOMPRESSORS]
    assert collect_sorted_rows(
        read_lines(spark, str(in_every_format)).select("file_name", "file_line", "line")
    ) == sorted(expected)


@pytest.mark.parametrize("suffix", DECOMPRESSORS)
def test_csv_readers_read_all_rows_and_ignore_sync_markers(
    spark, in_every_format, suffix
):
    file = str(in_every_format / f"full{suffix}")
    expected = list(range(5000))
    assert list(pd.read_csv(file)["né"]) == expected
    if suffix in (".gz", ".zst"):
        assert [value for (value,) in duckdb.read_csv(file).fetchall()] == expected
        assert pyarrow.csv.read_csv(file)["né"].to_pylist() == expected
    if suffix in (".gz", ".bz2"):
        assert [
            int(value) for (value,) in spark.read.csv(file, header=True).collect()
        ] == expected


@pytest.fixture
def split_small_files(monkeypatch, configure):
    """Use tiny input splits so that split boundaries fall before, inside and after sync markers."""
    monkeypatch.setattr(text_scans, "MIN_SPLIT_BYTES", 1)
    configure("spark.sql.files.maxPartitionBytes", "211")


@pytest.mark.parametrize("suffix", SEAMED)
def test_file_with_sync_markers_is_decompressed_in_parallel(
    spark, tmp_path, split_small_files, suffix
):
    texts = [
        f"\ufeffr{n}," + "é" * (n % 23) + "\r" * (n % 2) if n % 9 else ""
        for n in range(600)
    ]
    texts[300] = os.urandom(2000).hex()
    name = f"12:30{suffix}"
    lines_df = create_small_df(
        spark, enumerate(texts), "line_no long, line string"
    ).withColumn("file_name", lit(name))
    write_single_files(lines_df, str(tmp_path), {name: name}, "head", member_bytes=60)
    expected = [(name, *line) for line in enumerate(["head", *texts], 1)]
    assert (
        collect_sorted_rows(
            read_raw_lines(spark, str(tmp_path)).select(
                "file_name", "file_line", "line"
            )
        )
        == expected
    )

    file = Location(spark, str(tmp_path / name))
    assert text_scans.is_splittable(name, file.size(), file)
    partition_counts_df = (
        text_scans.scan_lines(spark, [], {}, {name: file}, True)
        .groupBy(spark_partition_id())
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 30


@pytest.mark.parametrize("suffix", SEAMED)
def test_reads_external_files_whose_members_end_mid_line(
    spark, tmp_path, split_small_files, suffix
):
    text = "".join(f"{n}\n" for n in range(400)).encode()
    compress = codec_of(suffix).member
    (tmp_path / f"a{suffix}").write_bytes(
        b"".join(
            compress(text[offset : offset + 101]).data for offset in range(0, 1600, 101)
        )
    )
    lines_df = read_lines(spark, str(tmp_path)).select("file_line", "line")
    assert collect_sorted_rows(lines_df) == [(n + 1, str(n)) for n in range(400)]


@pytest.mark.parametrize("suffix", SEAMED)
def test_rejects_truncated_file_with_sync_markers(
    spark, in_every_format, tmp_path, split_small_files, suffix
):
    first, second, _ = (
        (in_every_format / f"full{suffix}")
        .read_bytes()
        .split(sync_marker := codec_of(suffix).seam, 2)
    )
    (tmp_path / f"a{suffix}").write_bytes(first + sync_marker + second[:-20])
    with pytest.raises(InputError, match="cannot be unpacked"):
        read_lines(spark, str(tmp_path))


def test_compressed_job_output_blends_with_files_written_by_pandas(spark, tmp_path):
    header = "id\tsentiment\treview\n"
    reviews = "".join(
        f"r{n}\t{n % 2}\ta {('dull', 'great')[n % 2]} film\n" for n in range(10)
    )
    (tmp_path / "in.tsv.xz").write_bytes(
        lzma.compress(f"\ufeff{header}{reviews}".rstrip().encode())
    )
    input_path = f"{tmp_path}/in.tsv.xz"
    output_path = f"{tmp_path}/out.csv.gz"
    classify(
        spark,
        input_path,
        input_path,
        artifacts=str(tmp_path),
        output=output_path,
        mode="tfidf_word",
    )
    scores = pd.read_csv(output_path)
    assert list(scores.sentiment > 0.5) == [False, True] * 5

    pandas_paths = [
        f"{tmp_path}/other.csv{suffix}"
        for suffix in (".bz2", ".xz", ".zip", ".GZ", ".zst", ".tar", ".tar.gz")
    ]
    for path in pandas_paths:
        scores.assign(sentiment=1.0).to_csv(path, index=False)
    blend = pd.read_csv(
        blend_files(
            spark, [output_path, *pandas_paths], f"{tmp_path}/12:30.csv.zip"
        ).output
    )
    assert list(blend.id) == list(scores.id) and list(blend.sentiment) == pytest.approx(
        (scores.sentiment + 7) / 8
    )


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED])
@pytest.mark.parametrize("wide", [False, True])
def test_external_zip_is_extracted_in_bounded_blocks(method, wide):
    text = b"0_0,0.5\n" * 500_000
    archive = create_zip(text, method=method, force_zip64=wide)
    blocks = list(codec_of(".zip").unpack(as_stream([archive[:7], b"", archive[7:]])))
    assert b"".join(blocks) == text and max(map(len, blocks)) <= 2**20


def test_zip_entry_over_four_gigabytes_uses_zip64():
    codec = codec_of(".zip")
    member = codec.member(bytes(2**24))
    with zipfile.ZipFile(
        io.BytesIO(b"".join(codec.join([member] * 257, "big.csv.zip")))
    ) as archive:
        assert [(entry.filename, entry.file_size) for entry in archive.infolist()] == [
            ("big.csv", 257 * 2**24)
        ]
        assert archive.open("big.csv").read(4) == bytes(4)


def test_tar_entry_supports_long_name_and_size_over_eight_gigabytes():
    codec, name = codec_of(".tar"), "é" * 120
    header = next(
        codec.join(
            [
                CompressedMember(b"", 2**33, 0),
                CompressedMember(b"", 5, 0),
                codec.member(b"head\n"),
            ],
            f"{name}.tar",
        )
    )
    entry = tarfile.open(fileobj=io.BytesIO(header), mode="r|").next()
    assert (entry.name, entry.size) == (name, 2**33 + 5)


@pytest.mark.parametrize("packing", ["gz", "bz2", "xz"])
def test_tar_of_single_file_directory_is_extracted_in_bounded_blocks(packing):
    text = b"0_0,0.5\n" * 300_000
    blocks = list(
        codec_of(f".tar.{packing}").unpack(
            as_stream([create_tar(text, packing=packing)])
        )
    )
    assert b"".join(blocks) == text and max(map(len, blocks)) <= 2**20


@pytest.mark.parametrize(
    ("name", "content", "message"),
    [
        (
            "two.zip",
            create_zip(b"id,sentiment\n", b"id,sentiment\n"),
            "more than one file",
        ),
        ("short.zip", create_zip(os.urandom(500))[:300], "cut short"),
        ("plain.zip", b"id,sentiment\n", "not a zip archive"),
        (
            "two.tar",
            create_tar(b"id,sentiment\n", b"id,sentiment\n"),
            "more than one file",
        ),
        ("none.tar.gz", create_tar(packing="gz"), "no file"),
        (
            "wrong.tar.gz",
            create_tar(b"id,sentiment\n", packing="gz")[:-8] + bytes(8),
            "CRC check failed",
        ),
        ("short.zst", zstandard.compress(os.urandom(500))[:300], "cannot be unpacked"),
        ("plain.xz", b"id,sentiment\nr1,0.5\n", "cannot be unpacked"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_invalid_archive_error_includes_file_name(
    spark, tmp_path, name, content, message
):
    (tmp_path / name).write_bytes(content)
    with pytest.raises(InputError, match=f"{name}.*{message}"):
        blend_files(spark, [tmp_path / name], f"{tmp_path}/out.csv")


def test_task_output_is_moved_to_target_without_copying(spark, tmp_path, monkeypatch):
    moved_inodes = []
    original_move_over = Location.move_over

    def move_over_spy(file, target):
        moved_inodes.append(Path(urlparse(file.path).path).stat().st_ino)
        original_move_over(file, target)

    monkeypatch.setattr(Location, "move_over", move_over_spy)
    assert [
        Path(write_predictions(numbered(spark, 50), f"{tmp_path}/out.csv"))
        .stat()
        .st_ino
    ] == moved_inodes


def test_failed_write_preserves_existing_file_and_cleans_up(spark, tmp_path):
    (output_path := tmp_path / "out.csv").write_text("earlier")
    failing_df = numbered(spark, 50).withColumn(
        "id", expr("IF(line_no = 40, raise_error('made up'), id)")
    )
    with pytest.raises(Exception, match="made up"):
        write_predictions(failing_df, str(output_path))
    assert (
        list(tmp_path.iterdir()) == [output_path]
        and output_path.read_text() == "earlier"
    )


def test_task_retries_leave_no_partial_output(tmp_path):
    program = f"""
        from pyspark import TaskContext
        from textvane.sources import compression, single_files

        class Flaky(type(compression.codec_of(".gz"))):
            def member(self, text):
                assert b"\\n500\\n" not in text or TaskContext.get().attemptNumber() > 0
                return super().member(text)

            def join(self, members, file_name):
                for number, block in enumerate(super().join(members, file_name)):
                    assert number < 20 or TaskContext.get().attemptNumber() > 1
                    yield block

        single_files.codec_of = lambda name: Flaky()
        lines = spark.range(9000).selectExpr("'f' AS file_name", "id AS line_no", "string(id) AS line")
        single_files.write_single_files(lines, "{tmp_path}", {{"f": "out.gz"}}, "n", member_bytes=1000)
    """
    run_in_new_session(program, "local[2,3]")
    assert [file.name for file in tmp_path.iterdir()] == ["out.gz"]
    assert gzip.decompress((tmp_path / "out.gz").read_bytes()).decode().split() == [
        "n",
        *map(str, range(9000)),
    ]


def test_overwrites_and_reads_files_on_hadoop_filesystem(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.outputs.link./store", tmp_path.as_uri()
    )
    for score in (0.5, float("-inf")):
        rows = [(name, 1, "r1", score) for name in ("a.csv", "b.csv.xz")]
        output_dir = write_prediction_files(
            create_small_df(spark, rows, SCHEMA), "viewfs://outputs/store/new"
        )
        assert collect_sorted_rows(read_written_predictions(spark, output_dir)) == rows
