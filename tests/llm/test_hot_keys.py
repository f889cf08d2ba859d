"""Tests for skewed joins on content keys, with broadcasting disabled and one hot key in a third of the rows."""

import random

import pytest

from tarmac.llm.decontamination import find_overlaps
from tarmac.llm.near_duplicates import find_near_duplicates
from tarmac.llm.warc import describe_captures, read_warc, write_warc
from tarmac.workspace import create_local_dataframe
from tests.llm.corpus import collect_by_id, documents, prose
from tests.support import physical_plan

NUM_ROWS = 90


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch):
    monkeypatch.setattr("tarmac.operators.lookup.BROADCAST_LIMIT_BYTES", -1)


@pytest.fixture(scope="module")
def texts():
    """Skewed corpus in which every third text is a duplicate of the first."""
    rng = random.Random(21)
    hot_text = prose(rng, 40)
    return [prose(rng, 40) if i % 3 else hot_text for i in range(NUM_ROWS)]


def test_revisits_of_hot_payload_use_salted_join(spark, tmp_path, texts):
    rows = [(i, None, text) for i, text in enumerate(texts)]
    pages_df = create_local_dataframe(
        spark, rows, "page_id long, url string, html string"
    )
    write_warc(pages_df.repartition(4), str(tmp_path / "archives"))
    captures_df = describe_captures(read_warc(spark, str(tmp_path / "archives")))
    assert "_salt" in physical_plan(captures_df)
    actual = {
        i: (row["payload_bytes"], row["refers_to"])
        for i, row in collect_by_id(captures_df, "page_id").items()
    }
    assert actual == {
        i: (len(text.encode()), None if i % 3 or not i else 0)
        for i, text in enumerate(texts)
    }


def test_hot_benchmark_item_uses_salted_join(spark, texts):
    benchmark_df = create_local_dataframe(
        spark, [(1, texts[0]), (2, texts[1])], "item_id long, text string"
    )
    overlaps_df = find_overlaps(documents(spark, texts), benchmark_df).by_item()
    assert "_salt" in physical_plan(overlaps_df)
    expected = {i: 1 for i in range(0, NUM_ROWS, 3)} | {1: 2}
    assert {
        i: row["item_id"] for i, row in collect_by_id(overlaps_df).items()
    } == expected


def test_duplicates_across_cells_form_one_component(spark, texts):
    components = collect_by_id(
        find_near_duplicates(documents(spark, texts), cell_members=8)
    )
    assert [components[i]["component_id"] for i in range(NUM_ROWS)] == [
        i if i % 3 else 0 for i in range(NUM_ROWS)
    ]
