"""How likely a language model finds each document.

The model is causal self-attention over subword ids (``attention_model``).  A
text's score is the log10 probability of its tokens and its end, one after the
other.  A text is its words in small letters: the case of A-Z and the kind of white
space carry no cost.

Texts are encoded once and stored with their ids.  Learning starts from some windows of some
documents.  Then every task learns on by all tokens of its training texts, and the
attention weights and token distributions are the mean and sum over all tasks.  For the base score, words with
at least one in ``2**20`` of all occurrences, which are at most that many, are sent
to every task; the others meet their counts in a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.attention_model import SUMS, WINDOW, AttentionModel, Learner, Weights, joined, sums_shape, train
from marketlens.llm.staging import stage
from marketlens.llm.tokens import subword_encoder
from marketlens.llm.words import find_words, plain_words, text_blocks
from marketlens.sources.tables import read_table

FREQUENT_WORDS = 1 << 20
TRAINING_DOCUMENTS = 3000
"""Documents that learning starts from: those first in the order of their hashed ids."""

WINDOWS_PER_DOCUMENT = 40
"""Windows taken from each, at places spread at random over the whole text."""

BLOCK_TOKENS = 1 << 18
"""Texts are worked on in blocks of about this many tokens, which bounds the arrays."""

ENCODED_ROWS = 1000

END = 0
"""Stands for the end of a text among hashed words."""


def _count_words(batches):
    for batch in batches:
        found = [np.full(batch.num_rows, END, np.uint64)]
        found += [find_words(block).hashes for block in text_blocks(batch.column(0))]
        words, counts = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


_ENCODED = "row long, id long, held_out boolean, text string, ids binary"


def _encode(tokenizer_file: str | None, plain: bool = False):
    def run(batches):
        encoder = subword_encoder(tokenizer_file)
        number = TaskContext.get().partitionId() << 33
        # Few texts at a time, as their ids take as much memory as they do.
        for batch in (whole.slice(place, ENCODED_ROWS) for whole in batches for place in range(0, whole.num_rows, ENCODED_ROWS)):
            if plain:
                batch = batch.set_column(batch.schema.get_field_index("text"), "text", plain_words(batch.column("text")))
            ids = pa.array([one.astype(np.uint16).tobytes() for one in encoder.encode(batch.column("text"))], pa.binary())
            rows = pa.array(number + np.arange(batch.num_rows))
            yield pa.RecordBatch.from_arrays([rows, *batch.columns, ids], ["row", *batch.schema.names, "ids"])
            number += batch.num_rows

    return run


def encode_texts(rows: DataFrame, tokenizer_file: str | None = None, plain: bool = False) -> DataFrame:
    """Store ``rows(id, held_out, text)`` with a number for each row and the ids of its
    text; ``plain`` first reduces texts to their ``plain_words``."""
    return stage(rows.select("id", "held_out", "text").mapInArrow(_encode(tokenizer_file, plain), _ENCODED), "encoded")


def _token_blocks(column):
    """Consecutive texts of a column of ids: the first one's place and the ids of each."""
    texts, first, size = [], 0, 0
    for place, ids in enumerate(column):
        texts.append(np.frombuffer(ids.as_buffer(), np.uint16))
        size += len(texts[-1]) + 1
        if size >= BLOCK_TOKENS:
            yield first, texts
            texts, first, size = [], place + 1, 0
    if texts:
        yield first, texts


def _cut_windows(end: int):
    def run(batches):
        for batch in batches:
            windows = []
            for document, ids in zip(batch.column("id").to_pylist(), batch.column("ids").to_pylist()):
                ids = np.concatenate([[end], np.frombuffer(ids, np.uint16), np.full(WINDOW, end)]).astype(np.int32)
                places = np.random.default_rng(abs(document)).integers(0, len(ids) - WINDOW, WINDOWS_PER_DOCUMENT)
                windows += [ids[place : place + WINDOW + 1].tobytes() for place in places]
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.binary())], ["window"])

    return run


def _start(training: DataFrame, end: int, vocabulary: int) -> Weights:
    """Weights that all tasks begin with, from windows of at most ``TRAINING_DOCUMENTS`` rows."""
    chosen = training.select("row", "id").where("id is not null").orderBy(F.xxhash64("id"), "id", "row").limit(TRAINING_DOCUMENTS)
    windows = training.select("row", "ids").join(F.broadcast(chosen), "row").select("id", "ids").mapInArrow(_cut_windows(end), "window binary")
    # The order of rows must not change what is learned.
    windows = sorted(windows.toArrow().column(0).to_pylist())
    windows = np.frombuffer(b"".join(windows), np.int32).reshape(-1, WINDOW + 1)
    return train(windows, np.bincount(windows[:, 1:].ravel(), minlength=vocabulary))


_LEARNED = "number int, sums binary"


def _used_rows(sums: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(sums.any(axis=1))
    rows = [row.tobytes() for row in sums[used].astype(np.float32)]
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(rows, pa.binary())], ["number", "sums"])


def _add_rows(sums: np.ndarray, table) -> None:
    rows = np.frombuffer(b"".join(table.column(1).to_pylist()), np.float32).reshape(-1, SUMS)
    np.add.at(sums, table.column(0).to_numpy(), rows)


def _learn(start, end: int):
    def run(batches):
        learner = Learner(start.value)
        for batch in batches:
            for _, texts in _token_blocks(batch.column(0)):
                learner.read(texts, end)
        yield _used_rows(learner.sums())

    return run


def _add_up(shape: tuple[int, int]):
    def run(batches):
        sums = np.zeros(shape)
        for batch in batches:
            _add_rows(sums, batch)
        yield _used_rows(sums)

    return run


def train_attention(training: DataFrame, tokenizer_file: str | None = None) -> AttentionModel:
    """Train on rows of ``encode_texts``; all weights are learned from every token of them."""
    encoder = subword_encoder(tokenizer_file)
    start = _start(training, encoder.end, len(encoder.after_space))
    shape = sums_shape(start)
    sent = training.sparkSession.sparkContext.broadcast(start)
    learned = training.select("ids").mapInArrow(_learn(sent, encoder.end), _LEARNED)
    sums = np.zeros(shape)
    _add_rows(sums, learned.repartition("number").mapInArrow(_add_up(shape), _LEARNED).toArrow())
    return joined(start, sums).model()


_SCORES = "row long, id long, held_out boolean, n_tokens long, known long, log_counts double, score double, rare array<long>"


def _score(model, end: int, frequent: np.ndarray, counts: np.ndarray):
    """Score texts, and look up their words but for the rare ones, which are listed."""

    def run(batches):
        for batch in batches:
            scores = [np.zeros(0)]
            for _, texts in _token_blocks(batch.column("ids")):
                begins = np.cumsum([0] + [len(text) + 1 for text in texts[:-1]])
                scores.append(np.add.reduceat(model.value.token_log10(texts, end), begins))
            looked_up = [_look_up(block, frequent, counts) for block in text_blocks(batch.column("text"))]
            if not looked_up:
                continue
            n_tokens, known, log_counts, rare, n_rare = [np.concatenate(column) for column in zip(*looked_up)]
            borders = np.concatenate([[0], np.cumsum(n_rare)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), batch.column("held_out"), pa.array(n_tokens), pa.array(known), pa.array(log_counts),
                 pa.array(np.concatenate(scores)), pa.ListArray.from_arrays(borders, pa.array(rare.view(np.int64)))],
                ["row", "id", "held_out", "n_tokens", "known", "log_counts", "score", "rare"])

    return run


def _look_up(block, frequent, counts):
    words = find_words(block)
    owners = np.repeat(np.arange(len(block)), words.counts)
    places = np.searchsorted(frequent, words.hashes)
    places[places == len(frequent)] = 0
    is_frequent = frequent[places] == words.hashes if len(frequent) else np.zeros(len(owners), dtype=bool)
    times = counts[places[is_frequent]]
    sums = lambda values: np.bincount(owners[is_frequent], values, len(block))
    return (words.counts + 1, sums(None).astype(np.int64), sums(np.log10(times + 1.0)).astype(np.float64), words.hashes[~is_frequent],
            np.bincount(owners[~is_frequent], minlength=len(block)))


def score_texts(documents: DataFrame, held_out, tokenizer_file: str | None = None, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """Score every row of ``documents``; rows where ``held_out`` is true are not learned from.

    Returns the id, ``held_out``, ``n_tokens`` (words and the end), ``n_known`` (those the
    training rows have), ``train_tokens``, ``base_score`` and ``score``: the log10
    probability of the text by word counts with one added, and by the model.  A
    null text is empty and has only its end.  Repeated rows are scored and counted
    each time; a row without an id is learned from if ``held_out`` is null."""
    spark = documents.sparkSession
    rows = encode_texts(documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).cast("string").alias("text")),
        tokenizer_file, plain=True)
    training = rows.where("not held_out")
    counts = stage(training.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    whole = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("different"),
                       F.coalesce(F.sum(F.when(F.col("word") == END, F.col("n"))), F.lit(0)).alias("ends")).first()
    total, different, ends = whole["total"], whole["different"], whole["ends"]
    is_frequent = F.col("n") * FREQUENT_WORDS >= total
    frequent = counts.where(is_frequent).toArrow()
    words, times = frequent.column("word").to_numpy().view(np.uint64), frequent.column("n").to_numpy()
    order = np.argsort(words)
    words, times = words[order], times[order]

    model = spark.sparkContext.broadcast(train_attention(training, tokenizer_file))
    scored = stage(rows.mapInArrow(_score(model, subword_encoder(tokenizer_file).end, words, times), _SCORES), "scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.where(~is_frequent), "word")
    rest = rare.groupBy("row").agg(F.count("n").alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_counts"))
    added = lambda one, more: F.col(one) + F.coalesce(more, F.lit(0))
    smoothing = float(np.log10(total + different + 1))
    return scored.drop("rare").join(rest, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        (added("known", "more_known") + (1 if ends else 0)).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (added("log_counts", "more_counts") + float(np.log10(ends + 1)) - F.col("n_tokens") * smoothing).alias("base_score"),
        "score")


def scored_documents(spark, base_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a seventh of it, by the checksum of the id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, base_dir, "documents"), held_out)
