"""The term matrix against plain word counts, and the audit against applying the filters one by one."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa

from marketlens.llm.filter_audit import audit_filters, audited_filters
from marketlens.llm.term_matrix import PART_NUMBERS, _all_numbers, _in_order, term_matrix

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_audit(documents, labels):
    """Apply the filters in every order to ``(doc_id, text, lang)`` rows."""
    first = {}
    for i, text, _ in documents:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    good = {i for i, quality, _ in labels if i is not None and quality == 1}
    toxic = {i for i, _, mark in labels if i is not None and mark == 1}
    parts = {}
    for i, text, lang in documents:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": i is not None and i > first[text]}
        parts.setdefault(lang or "", []).append((i, {name for name, failed in fails.items() if failed}))
    out = {}
    for part, rows in parts.items():
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                failing = [row for row in rows if name in row[1]]
                shapley[name] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(row[1] == {name} for row in rows),
                    sum(row[0] in good for row in gone), sum(row[0] in toxic for row in gone))
        for (of, order, step), row in list(out.items()):
            if of == part:
                out[of, order, step] = (*row[:6], shapley[order[step - 1]])
    return out


def as_dict(report):
    rows = report.collect()
    found = {tuple(row)[:3]: tuple(row)[3:] for row in rows}
    assert len(found) == len(rows)
    return found


def test_whole_table(spark, small_dir):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(*columns).collect()]
    expected = plain_audit(read("documents", "doc_id", "text", "lang"), read("labels", "doc_id", "quality", "toxic"))
    assert as_dict(audited_filters(spark, small_dir)) == expected


def test_odd_rows(spark):
    # Made up for the test: repeated ids and rows, nulls, blanks and a column named like one of the results.
    many = " ".join(f"Ab{n}" for n in range(120))
    documents = [(1, many, "en"), (2, many, "en"), (2, many, "en"), (None, many, None), (3, None, None), (4, "", ""), (5, " \t\n", "fr"),
                 (6, "é" * 300 + " ABC |", "fr"), (7, "same " * 150, None), (7, "other " * 150, None)]
    labels = [(2, 1, 0), (2, 1, None), (3, None, 1), (6, 0, 1), (None, 1, 1)]
    frame = spark.createDataFrame([(*row, "x") for row in documents], "doc_id long, text string, lang string, failed string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    assert as_dict(audit_filters(frame.repartition(3), marks)) == plain_audit(documents, labels)
    assert audit_filters(frame.limit(0), marks).count() == 0


def test_matrix_holds_the_word_counts(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").repartition(4)
    shards, dictionary = term_matrix(documents)
    terms = {row.number: row.term for row in dictionary.collect()}
    assert len(set(terms.values())) == len(terms) == dictionary.count()
    found = {}
    for shard in shards.collect():
        bounds, counts = np.frombuffer(shard.bounds, np.int32), np.frombuffer(shard.counts, np.int32)
        columns = np.frombuffer(shard.columns, np.int64)
        for row, begin, end in zip(shard.rows, bounds, bounds[1:]):
            found[row.doc_id] = {terms[c]: n for c, n in zip(columns[begin:end].tolist(), counts[begin:end].tolist())}
    assert found == {row.doc_id: dict(Counter(WORD.findall(row.text or ""))) for row in documents.collect()}


def test_word_numbers_of_a_shard_are_stored_small():
    pick = np.random.default_rng(2)
    ranks = [np.sort(pick.choice(2000, 50, replace=False)) for _ in range(400)]
    parts = pick.permutation(400).astype(np.int32)
    group = pa.RecordBatch.from_pydict({"shard": np.full(400, 7), "part": parts, "ranks": pa.array([r.tolist() for r in ranks], pa.list_(pa.int32()))})
    found = _in_order(group)
    expected = np.sort(np.concatenate([int(part) * PART_NUMBERS + some for part, some in zip(parts, ranks)]))
    assert (_all_numbers(found["numbers"][0], found["n_terms"][0]) == expected).all()
    assert len(found["numbers"][0]) < 3 * len(expected)
