"""Tests that archives are valid WARC and that index lookups return exactly the selected payloads."""

import gzip
import re

import pytest
from pyspark.errors import PythonException

from queuelens.llm import warc
from tests.llm.corpora import generate_text, add_conflicting_columns
from tests.support import collect_by_key

PAGES_SCHEMA = "page_id long, url string, html string"

# Synthetic pages; one URL and one payload attempt WARC header injection.
ROWS = [
    (1, "https://example.org/a", "<p>é</p>"),
    (2, "https://example.org/b\r\nWARC-Type: revisit", "x\r\n\r\nWARC/1.1\r\n\r\n"),
    (3, None, "<p>é</p>"),
    (4, "https://example.org/d", None),
    (5, "https://example.org/e", ""),
    (6, "https://example.org/long", generate_text(0, 100_000)),
    *(
        (page_id, f"https://example.org/{page_id}", generate_text(page_id, 50))
        for page_id in range(10, 60)
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    pages = add_conflicting_columns(
        spark.createDataFrame(ROWS, PAGES_SCHEMA).repartition(2)
    )
    warc.write_archives(pages, f"file:{path}", file_bytes=5000)
    return path


def test_archives_can_be_read_sequentially_without_index(folder):
    files = list((folder / "records").iterdir())
    headers = []
    for data in (gzip.decompress(file.read_bytes()) for file in files):
        while data:
            header, _, rest = data.partition(b"\r\n\r\n")
            headers.append(dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode())))
            end = int(headers[-1]["Content-Length"])
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and rest[end : end + 4] == b"\r\n\r\n"
            )
            data = rest[end + 4 :]

    page_ids = {header["WARC-Record-ID"]: header["Page-ID"] for header in headers}
    revisits = {
        header["Page-ID"]: page_ids[header["WARC-Refers-To"]]
        for header in headers
        if "WARC-Profile" in header
    }
    assert len(files) > 2 and all(file.name.endswith(".warc.gz") for file in files)
    assert len(page_ids) == len(headers) == len(ROWS) and revisits == {
        "3": "1",
        "5": "4",
    }


@pytest.mark.parametrize("selection", ["true", "page_id % 3 = 0", "false"])
def test_selected_records_round_trip(spark, folder, selection):
    selected = warc.read_index(spark, str(folder)).filter(selection)
    records = warc.read_records(selected, str(folder), max_gap=500, max_read=2000)
    expected_by_page = {
        page_id: ("response", None, (html or "").encode()) for page_id, _, html in ROWS
    }
    expected_by_page |= {3: ("revisit", 1, None), 5: ("revisit", 4, None)}
    expected = {
        row.page_id: expected_by_page[row.page_id] for row in selected.collect()
    }
    assert (
        collect_by_key(records, "page_id", "record_type", "refers_to", "payload")
        == expected
    )


def test_coalesces_nearby_ranges_up_to_max_read_size():
    ranges = [
        (0, 10),
        (10, 10),
        (25, 10),
        (41, 10),
        (51, 90),
        (141, 10),
        (141, 10),
        (151, 500),
    ]
    reads = [
        (start, end, len(merged))
        for start, end, merged in warc.coalesce_ranges(ranges, max_gap=5, max_read=100)
    ]
    assert reads == [
        (0, 35, 3),
        (41, 141, 2),
        (141, 151, 1),
        (141, 151, 1),
        (151, 651, 1),
    ]


def test_small_payloads_null_ids_and_duplicate_rows_remain_response_records(
    spark, tmp_path
):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]
    index = warc.write_archives(
        spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )
    records = (
        warc.read_records(index, str(tmp_path))
        .orderBy("page_id")
        .select("page_id", "refers_to")
    )
    assert list(map(tuple, records.collect())) == [
        (None, None),
        (1, None),
        (2, None),
        (3, None),
        (3, None),
        (4, 3),
    ]


def test_invalid_offset_raises_error(spark, folder):
    shifted = (
        warc.read_index(spark, str(folder))
        .filter("page_id = 1")
        .selectExpr("file", "offset + 1 offset", "length")
    )
    with pytest.raises(PythonException, match="decompressing"):
        warc.read_records(shifted, str(folder)).collect()
