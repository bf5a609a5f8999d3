"""Benchmark leaks, also with other numbers, names and units."""

import pytest

from hourlake.llm import templates
from hourlake.llm.templates import find_leaks, remove_leaks

QUESTION = "A train leaves Boston at 5 km per hour and after 5 hours it meets another train that left from Boston too."
OTHER = "A train leaves Madrid at 7 miles per hour and after 7 hours it meets another train that left from Madrid too."
BROKEN = "A train leaves Madrid at 7 miles per hour and after 9 hours it meets another train that left from Paris too."
SHORT = "The quick brown fox jumps over lazy dogs."


@pytest.fixture(params=[4_000_000, 3], ids=["one block", "blocks"])
def blocks(request, monkeypatch):
    monkeypatch.setattr(templates, "BLOCK", request.param)


def test_leaks(spark, blocks):
    items = spark.createDataFrame([(7, QUESTION), (8, SHORT), (9, None), (10, ""), (7, QUESTION)], "item_id long, text string")
    docs = spark.createDataFrame(
        [
            (1, f"Some words before. {QUESTION} And after."), (2, f"Other words. {OTHER}"), (3, BROKEN),
            (4, None), (5, ""), (6, f"Now the quick, brown fox jumps over lazy dogs again"), (7, "nothing of the kind " * 9),
            (2, f"Other words. {OTHER}"), (None, QUESTION),
        ],
        "doc_id long, text string",
    ).selectExpr("*", "1 as row", "2 as item_id")
    assert sorted(r.item_id for r in find_leaks(docs, items).collect()) == [7, 7, 7, 8]
    clean = remove_leaks(docs, items)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 7]


SUM = "Compute 12 + 35 - 7 + 48 - 19 + 6"
MOSTLY_NUMBERS = "Please add the numbers in this short list 1 2 3 4 5 6 7 8 9 10"
TWO_NUMBERS = "A box holds 3 red balls and another box holds 5 blue balls that nobody has ever counted before."


def test_verbatim_and_edited_copies(spark, blocks):
    items = [(1, SUM), (2, "What is the capital of Peru?"), (3, MOSTLY_NUMBERS), (4, TWO_NUMBERS), (5, QUESTION), (6, "Why?")]
    docs = [
        (1, f"First this: {SUM} and more."), (2, "Asked what is the capital of Peru today"), (3, MOSTLY_NUMBERS),
        (4, TWO_NUMBERS.replace("3", "4").replace("5", "4")), (5, QUESTION.replace("from Boston", "from Paris")),
        (6, "why"), (7, "Nobody knows why. Please add the numbers in this short list of friends"),
    ]
    found = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert sorted(r.item_id for r in found.collect()) == [1, 2, 3, 4, 5, 6]


def test_empty_tables(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, QUESTION)], "doc_id long, text string")
    assert find_leaks(docs, items).count() == 0
    assert remove_leaks(docs, items).count() == 1
    assert find_leaks(docs.limit(0), items).count() == 0
