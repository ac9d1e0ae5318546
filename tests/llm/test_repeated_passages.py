"""Removal of repeated passages against a plain search over all windows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from marketlens.llm.repeated_passages import documents_without_repeats, least_of_runs, merge_windows, remove_repeats, run_hashes


def plain_removal(rows, size):
    """``(id, n_words, n_removed, text)`` of each row, by comparing windows as tuples."""
    split = [(i, re.findall("[^\x20\x09-\x0d]+", text or "")) for i, text in rows]
    first = {}
    for i, words in split:
        for place in range(len(words) - size + 1):
            if i is not None:
                window = tuple(words[place : place + size])
                first[window] = min(first.get(window, i), i)
    out = []
    for i, words in split:
        gone = set()
        for place in range(len(words) - size + 1):
            if i is not None and first[tuple(words[place : place + size])] < i:
                gone.update(range(place, place + size))
        out.append((i, len(words), len(gone), " ".join(word for n, word in enumerate(words) if n not in gone)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def made_up_texts():
    """Random words for the test, with shared passages, copies, repeated ids and odd rows."""
    choose = random.Random(3)
    some = lambda n: " ".join(choose.choice("abcdefghij") + choose.choice("klmnopq") for _ in range(n))
    passage, short = some(30), some(11)
    rows = [(n, f"{some(choose.randrange(40))} {passage if n % 3 else short}\t{some(choose.randrange(40))}") for n in range(40)]
    rows += [(100 + n, rows[4][1]) for n in range(12)]
    rows += [(3, some(50)), (3, passage), (50, "x " * 60), (51, "x " * 13), (52, None), (53, ""), (54, " \n\x0b"), (None, passage),
             (55, f"É {short}\x00 \U0001f600 {short}"), (55, f"É {short}\x00 \U0001f600 {short}"), (-7, f"{short} {short.upper()}")]
    return rows


@pytest.mark.parametrize("size", [4, 12])
def test_equals_the_plain_search(spark, made_up_texts, size):
    documents = spark.createDataFrame([(i, text, "en") for i, text in made_up_texts], "doc_id long, text string, n_words string")
    found = [tuple(row) for row in remove_repeats(documents.repartition(5), window_words=size).collect()]
    assert sorted(found, key=repr) == plain_removal(made_up_texts, size)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_table_with_digest(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = {i: (n, gone, hashlib.sha256(text.encode()).hexdigest()) for i, n, gone, text in plain_removal(rows, 50)}
    found = {row[0]: tuple(row)[1:] for row in documents_without_repeats(spark, small_dir).collect()}
    assert found == expected
    assert sum(row[1] for row in found.values()) > 0


def test_runs():
    values = np.random.default_rng(1).integers(0, 99, 60).astype(np.uint64)
    for size in (1, 2, 5, 41):
        assert least_of_runs(values, size).tolist() == [values[n : n + size].min() for n in range(61 - size)]
    repeated = np.tile(values[:7], 3)
    assert np.array_equal(run_hashes(repeated, 5)[:7], run_hashes(repeated, 5)[7:14])
    assert len(set(run_hashes(values, 5).tolist())) == 56
    begins, ends = merge_windows(np.array([9, 0, 3, 20, 8, 3]), 5)
    assert (begins.tolist(), ends.tolist()) == ([0, 20], [14, 25])
