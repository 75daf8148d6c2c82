import bz2
import gzip
import random
import re
import zlib

import pytest

from tallyrank.jobs import load
from tallyrank.plans.files import scan_text_lines
from tallyrank.plans.stored import load_delivered_files
from tallyrank.sources.filesystem import HadoopPath
from tallyrank.sources.text_files import (
    list_files,
    read_files,
    read_lines,
    restore_files,
)
from tallyrank.sources.versions import VersionedTable
from tests.faults import InjectedFailure, crash_before_commit
from tests.support import LONG_MAX, LONG_MIN, to_multiset, run_sql, table

ARCHIVE_SCHEMA = "file_name string, file_bytes binary"

# Synthetic input files; some deliberately have invalid encodings or unusual names.
FILES = {
    "endings.csv": b"A,lf,1\nA,crlf,2\r\nA,cr,3\r\r\nA,last,4",
    "not endings.csv": "A,a\x0bb\x0cc\x85d\u2028e,5\n".encode(),
    "marked.csv": b"\xef\xbb\xbf\xef\xbb\xbfA,x,6\n\xef\xbb\xbfshort\n",
    "marked.csv.gz": gzip.compress(b"\xef\xbb\xbfA,x,7\n")
    + gzip.compress(b"A,x,(n/a)\n"),
    "mark only.csv": b"\xef\xbb\xbf",
    "mark and ending.csv": b"\xef\xbb\xbf\n",
    "latin.csv": "A,Zürich é,8\n".encode("latin-1"),
    "empty.csv": b"",
    "empty.csv.gz": gzip.compress(b""),
    "blank.csv": b"\n \n",
    "50%25 + [a]{b}*?#'é.csv": b"A,x,9\n",
    "a=b.csv": b"A,x,10\n",
    "_unfinished.csv": b"A,x,11\n",
    "_day=1.csv": b"A,x,12\n",
    "_metadata.csv": b"A,x,13\n",
    ".unfinished.csv": b"A,x,14\n",
}

# Plain-text files whose names imply compression, or that Spark skips or cannot open natively.
MISLEADING_NAMES = [
    *[
        f"a.{suffix}"
        for suffix in ("bz2", "deflate", "snappy", "lz4", "zst", "zstd", "gzip", "GZ")
    ],
    *("a.csv._COPYING_", "t 10:30.csv", "50% [é],+.bz2"),
]
COMPRESSORS = {
    "b.bz2": bz2.compress,
    "b.deflate": zlib.compress,
    "b 10:30.gz": gzip.compress,
}


def lines_by_file(files):
    file_lines = {}
    for name, content in files:
        if not name.startswith(("_", ".")):
            content = gzip.decompress(content) if name.endswith(".gz") else content
            lines = re.split(
                "\r\n|\n|\r", content.decode(errors="replace").removeprefix("\ufeff")
            )
            file_lines[name] = lines if lines[-1] else lines[:-1]
    return file_lines


def expected_lines(files):
    return [
        (name, line) for name, lines in lines_by_file(files).items() for line in lines
    ]


def expected_ledger(files):
    def classify(line):
        fields = line.strip("".join(map(chr, range(33)))).split(",", 2)
        if len(fields) < 3:
            return "blank" if fields == [""] else "format"
        is_number = re.fullmatch("[+-]?[0-9]+", fields[2])
        return (
            "ok" if is_number and LONG_MIN <= int(fields[2]) <= LONG_MAX else "number"
        )

    statuses = {
        name: list(map(classify, lines)) for name, lines in lines_by_file(files).items()
    }
    return [
        (name, *map(s.count, ("ok", "format", "number")))
        for name, s in statuses.items()
    ]


def write_input_files(input_dir, names):
    input_dir.mkdir(exist_ok=True)
    for name in names:
        (input_dir / name).write_bytes(FILES[name])
    return str(input_dir)


def test_restore_files_writes_exact_bytes_and_no_extra_files(spark, tmp_path):
    output_dir = tmp_path / "new folder"
    restore_files(table(spark, ARCHIVE_SCHEMA, FILES.items()), str(output_dir))
    assert {path.name: path.read_bytes() for path in output_dir.iterdir()} == FILES


def test_restore_files_rejects_existing_dir_and_path_traversal(spark, tmp_path):
    traversal_df = table(spark, ARCHIVE_SCHEMA, [("../outside", b"x")])
    with pytest.raises(FileExistsError):
        restore_files(traversal_df, str(tmp_path))
    with pytest.raises(Exception, match="is not a file name"):
        restore_files(traversal_df, str(tmp_path / "new"))
    assert not (tmp_path / "outside").exists()


def test_read_lines_handles_line_endings_boms_encodings_and_file_names(spark, tmp_path):
    assert to_multiset(
        read_lines(spark, write_input_files(tmp_path, FILES))
    ) == to_multiset(expected_lines(FILES.items()))


def test_each_malformed_sequence_becomes_one_replacement_character(spark, tmp_path):
    # Random bytes chosen to produce truncated, overlong and surrogate UTF-8 sequences.
    alphabet = (
        b"a\n\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf1\xf4\xf5\xff"
    )
    content = bytes(random.Random(3).choices(alphabet, k=100_000))
    (tmp_path / "noise").write_bytes(content)
    assert to_multiset(read_lines(spark, str(tmp_path))) == to_multiset(
        expected_lines([("noise", content)])
    )


def test_file_queries_match_direct_archive_read(spark, data_dir):
    _, files = run_sql(data_dir, "SELECT file_name, file_bytes FROM population_files")
    assert to_multiset(scan_text_lines(spark, data_dir)) == to_multiset(
        expected_lines(files)
    )
    assert to_multiset(load_delivered_files(spark, data_dir)) == to_multiset(
        expected_ledger(files)
    )


def test_files_are_loaded_exactly_once_across_runs_and_crashes(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "store"))
    names = list(FILES)
    input_dir = write_input_files(tmp_path / "in box", names[:3])
    assert load.load_new_files(store, input_dir) == 3

    write_input_files(tmp_path / "in box", names[3:])
    with crash_before_commit(), pytest.raises(InjectedFailure):
        load.load_new_files(store, input_dir)
    assert load.read_loaded_files(store).count() == 3

    assert load.load_new_files(store, input_dir) == 9
    assert load.load_new_files(store, input_dir) == 0
    assert to_multiset(load.read_loaded_files(store)) == to_multiset(
        expected_ledger(FILES.items())
    )
    assert sorted(row.population for row in load.loaded_records(store).collect()) == [
        *range(1, 11)
    ]
    assert sorted(load.read_rejected_lines(store).collect()) == [
        ("marked.csv", "format_error", "\ufeffshort"),
        ("marked.csv.gz", "number_error", "A,x,(n/a)"),
    ]


def test_files_with_misleading_names_are_not_skipped(spark, tmp_path):
    input_dir = tmp_path / "in box"
    names = [*MISLEADING_NAMES, *COMPRESSORS, "plain.csv"]
    input_dir.mkdir()
    for name in names:
        (input_dir / name).write_bytes(
            COMPRESSORS.get(name, bytes)(b"x^2,y,1\r\nshort")
        )
    (input_dir / "empty.bz2").touch()
    expected = [(name, line) for name in names for line in ("x^2,y,1", "short")]
    assert to_multiset(read_lines(spark, str(input_dir))) == to_multiset(expected)

    store = VersionedTable(spark, str(tmp_path / "store"))
    assert load.load_new_files(store, str(input_dir), files_per_run=6) == len(names) + 1
    assert len(store.runs()) == 3
    ledger = [("empty.bz2", 0, 0, 0), *[(name, 1, 1, 0) for name in names]]
    assert to_multiset(load.read_loaded_files(store)) == to_multiset(ledger)


def test_magic_bytes_are_read_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        HadoopPath, "read", lambda *_: pytest.fail("opened outside a task")
    )
    compressed_names = [f"{number}.bz2" for number in range(20)]
    for name in compressed_names:
        (tmp_path / name).write_bytes(bz2.compress(b"A,x,1"))
    (tmp_path / "plain.bz2").write_text("A,x,1")
    expected = to_multiset(
        [(name, "A,x,1") for name in [*compressed_names, "plain.bz2"]]
    )
    assert to_multiset(read_lines(spark, str(tmp_path))) == expected
    paths = [row.path for row in list_files(spark, str(tmp_path)).collect()]
    assert to_multiset(read_files(spark, paths).drop("path")) == expected


def test_reads_compressed_files_from_hadoop_only_filesystem(spark, tmp_path):
    (tmp_path / "a.bz2").write_bytes(bz2.compress(b"A,x,1"))
    setting = "fs.viewfs.mounttable.mounted.link./in"
    spark.conf.set(setting, tmp_path.as_uri())
    try:
        assert read_lines(spark, "viewfs://mounted/in").collect() == [
            ("a.bz2", "A,x,1")
        ]
    finally:
        spark.conf.unset(setting)


@pytest.mark.parametrize("name", ["a.bz2", "a.csv._COPYING_", "t 10:30.csv"])
def test_read_lines_accepts_single_file_with_misleading_name(spark, tmp_path, name):
    (tmp_path / name).write_text("A,x,1")
    assert read_lines(spark, str(tmp_path / name)).collect() == [(name, "A,x,1")]


def test_files_with_same_name_in_different_subdirs_are_distinct(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path / "store"))
    input_dir = tmp_path / "in"
    for subdir, num_loaded in [
        ("day=1", 1),
        ("day=2", 1),
        ("late/again", 1),
        ("_unfinished", 0),
    ]:
        (input_dir / subdir).mkdir(parents=True)
        (input_dir / subdir / "a.csv").write_text("A,x,1")
        assert load.load_new_files(store, str(input_dir)) == num_loaded
    names = sorted(row.file_name for row in load.loaded_records(store).collect())
    assert names == ["day=1/a.csv", "day=2/a.csv", "late/again/a.csv"]
    assert read_lines(spark, str(input_dir)).count() == 3
