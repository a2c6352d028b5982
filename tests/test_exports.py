"""Tests for parsing CSV exports and text listings, using synthetic files with many deliberately malformed records."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from pixelkin.jobs.folders import get_csv_export
from pixelkin.jobs.quality import import_csv_exports, import_listings, quarantine
from pixelkin.sources.exports import to_csv_records, read_csv_exports, read_listings
from tests.brute_force import to_bit_text
from tests.support import (
    assert_same_rows,
    make_df,
    random_hash,
    collect_rows,
    write_folder,
)

HASH = random_hash(0)
BIT_TEXT = to_bit_text(HASH)
SINGLE_LINE_BIT_TEXT = BIT_TEXT.replace("\n", "")
TABBED_BIT_TEXT = BIT_TEXT.replace(" ", "\t ")
HEADER = ",img_names,hash_value\n"
NAMES = [
    "a.jpg",
    " padded.jpg ",
    " ",
    'say "hi".jpg',
    '"',
    "x, y.jpg",
    "[1].jpg",
    "a],b",
    "#1",
    "back\\",
    "絵.jpg",
    "null",
]
FILE_NUMBER_EXPR = "int(substring_index(source_file, '/', -1))"


def quote_csv_field(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def write_numbered_files(folder, contents: list[str]) -> str:
    return write_folder(
        folder / "in",
        {
            str(file_number): content.encode()
            for file_number, content in enumerate(contents)
        },
    )


def make_mixed_validity_files(
    valid: list[tuple], invalid: list[str], endings: list[str], header: str = ""
) -> tuple[list, list, Counter]:
    """Generate files that mix valid and invalid records. Return their contents, expected rows and per-file error counts."""
    rng = random.Random(0)
    contents = []
    expected = []
    error_counts = Counter()
    for file_number, ending in enumerate(endings * 6):
        records = rng.sample(
            [*valid, *((text,) for text in invalid)], rng.randrange(1, 15)
        )
        content = header + "\n".join(record[0] for record in records) + ending
        contents.append(
            content.replace("\n", "\r\n")
            if file_number // len(endings) % 2
            else content
        )
        expected += [
            (file_number, *record[1:], HASH) for record in records if len(record) > 1
        ]
        error_counts[file_number] = sum(len(record) == 1 for record in records) + bool(
            ending.strip()
        )
    return contents, expected, error_counts


def test_csv_records_are_validated_independently(spark, tmp_path):
    valid = [
        (f'{index},{quote_csv_field(name)},"{BIT_TEXT}"', index, name)
        for index, name in enumerate(NAMES)
    ]
    valid += [
        (f'7,{name},"{BIT_TEXT}"', 7, name)
        for name in NAMES
        if not {'"', ","} & set(name)
    ]
    valid += [
        (f"{'9' * 18},b,{SINGLE_LINE_BIT_TEXT}", 10**18 - 1, "b"),
        (f'"007",c,"{TABBED_BIT_TEXT}"', 7, "c"),
    ]
    invalid = [
        f'{index},a,"{BIT_TEXT}"'
        for index in ("", "-1", "+1", " 1", "1.0", "x", "9" * 19, "٣")
    ]
    invalid += [f'1,{name},"{BIT_TEXT}"' for name in ("", '""', "a,b")]
    invalid += [f'1,a,"{BIT_TEXT}"{suffix}' for suffix in (",", ",x", ",,", " ")]
    invalid += [
        f'1,a,"{bits}"'
        for bits in (
            "",
            BIT_TEXT[:-3] + "]",
            "[0 " + BIT_TEXT[1:],
            BIT_TEXT.replace("1", "?", 1),
            BIT_TEXT + " ",
        )
    ]
    invalid += ["1,a", "1,a,", "warning: slow read, 3 tries", HEADER.strip()]
    endings = [
        "",
        "\n",
        "\n\n",
        f'\n5,a,"{BIT_TEXT}',
        f'\n5,a,"{BIT_TEXT}\n',
        f'\n5,a,"{BIT_TEXT[:99]}',
        '\n5,"a',
    ]
    contents, expected, error_counts = make_mixed_validity_files(
        valid, invalid, endings, HEADER
    )

    output = str(tmp_path / "out")
    folder = write_numbered_files(tmp_path, [*contents, "", HEADER, HEADER.strip()])
    for _ in range(2):
        records_df = import_csv_exports(spark, folder, output)
        assert_same_rows(
            records_df.selectExpr(FILE_NUMBER_EXPR, "row_index", "img_names", "hash"),
            expected,
        )
    rejected_rows = collect_rows(
        quarantine(spark, output).read().selectExpr(FILE_NUMBER_EXPR, "fault", "text")
    )
    assert Counter(row[0] for row in rejected_rows) == error_counts
    assert all(fault and text for _, fault, text in rejected_rows)


def test_csv_accepts_mixed_line_endings_and_preserves_them_in_names(spark, tmp_path):
    names = ["a\nb", "a\r\nb", "a\rb", "a\n\nb\r"]
    content = HEADER + "".join(
        f'1,{quote_csv_field(name)},"{BIT_TEXT}"{line_ending}'
        for name, line_ending in zip(names, ["\r\n", "\n"] * 2)
    )
    parsed_df = read_csv_exports(spark, write_numbered_files(tmp_path, [content]))
    assert_same_rows(
        parsed_df.select("img_names", "fault"), [(name, None) for name in names]
    )


def test_reads_all_records_from_large_csv_file(spark, tmp_path):
    content = HEADER + "".join(
        f'{index},{"n" * (index % 97 + 1)},"{BIT_TEXT}"\n' for index in range(20_000)
    )
    parsed_df = read_csv_exports(spark, write_numbered_files(tmp_path, [content]))
    assert collect_rows(parsed_df.groupBy("fault").count()) == [(None, 20_000)]


def test_csv_export_round_trip(spark, tmp_path):
    rows = [
        (name, random_hash(name))
        for name in [*NAMES, "a\nb", "a\r\nb", "a\rb", "\ttab\r", '""']
    ]
    export = get_csv_export(spark, str(tmp_path))
    export.replace(
        to_csv_records(
            make_df(spark, [*rows, ("broken", None)], "img_path string, hash string")
        )
    )
    assert_same_rows(
        export.read(), [(name, to_bit_text(hash_value)) for name, hash_value in rows]
    )
    parsed_df = read_csv_exports(spark, export.parts, indexed=False)
    assert_same_rows(
        parsed_df.select("img_names", "hash", "fault"), [(*row, None) for row in rows]
    )
    assert all(
        part.read_text().startswith("img_names,hash_value\n")
        for part in tmp_path.glob("csv/*/part-*")
    )


@pytest.mark.parametrize("split_bytes", ["128m", "700"])
def test_listing_import_keeps_valid_records_adjacent_to_malformed_ones(
    spark, tmp_path, split_bytes
):
    valid = [(f"{BIT_TEXT},{name}", name) for name in [*NAMES, "a\rb", "a\x85b "]] + [
        (f"{SINGLE_LINE_BIT_TEXT},flat", "flat")
    ]
    invalid = [
        f"{BIT_TEXT},",
        f"{BIT_TEXT} ,a",
        f" {BIT_TEXT},a",
        f"[{BIT_TEXT},a",
        f"{BIT_TEXT[1:]},a",
        f"{BIT_TEXT[:-3]}],a",
        BIT_TEXT[:200],
        BIT_TEXT,
    ]
    invalid += [
        ",a.jpg",
        "warning: slow read, 3 tries",
        "[INFO] done",
        f"note\r{BIT_TEXT},a",
    ]
    contents, expected, error_counts = make_mixed_validity_files(
        valid, invalid, ["", "\n", "\n\n", f"\n{BIT_TEXT[:99]}"]
    )
    expected.append((len(contents), "second", HASH))
    error_counts[len(contents) + 1] = 1
    folder = write_numbered_files(
        tmp_path,
        [*contents, f"\n{BIT_TEXT},second\n", f"{BIT_TEXT[1:]},beheaded\n", ""],
    )

    session = spark.newSession()
    output = str(tmp_path / "out")
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    assert_same_rows(
        import_listings(session, folder, output).selectExpr(
            FILE_NUMBER_EXPR, "img_names", "hash"
        ),
        expected,
    )
    assert {
        file_number
        for (file_number,) in collect_rows(
            quarantine(spark, output).read().selectExpr(FILE_NUMBER_EXPR)
        )
    } == set(+error_counts)


def test_rejected_records_include_source_file(spark, tmp_path):
    folder = write_folder(
        tmp_path, {"run 1+%20.txt": f"{BIT_TEXT},a\nlog line\n".encode()}
    )
    rejected_df = (
        read_listings(spark, folder)
        .filter("fault IS NOT NULL")
        .select("source_file", "fault", "text")
    )
    assert collect_rows(rejected_df) == [
        (f"file:{tmp_path}/run 1+%20.txt", "other_text", "log line\n")
    ]
