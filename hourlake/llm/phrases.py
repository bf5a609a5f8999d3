"""Remove phrases that recur in a corpus, found with Aho-Corasick automata.

Anchors narrow the corpus to stretches that may recur (see :mod:`.repeats`).  The
stretches are dealt into shards; each shard compiles one automaton from the
phrases in its stretches and streams the stretches of all documents through it,
which counts every phrase wherever it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from hourlake.llm.repeats import Units, covered, repeated_windows, with_row_key
from hourlake.llm.text import pieces, word_hashes, words

#: First of the 2,048 code points that no character may have.
_SURROGATES = 0xD800


def _symbols(texts: list[bytes]) -> list[str]:
    """The texts with each different word as one character, the same in all."""
    known: dict[bytes, str] = {}
    out = []
    for text in texts:
        symbols = []
        for word in text.split():
            symbol = known.get(word)
            if symbol is None:
                code = len(known) + 1
                symbol = known[word] = chr(code if code < _SURROGATES else code + 2048)
            symbols.append(symbol)
        out.append("".join(symbols))
    return out


def recurring_phrases(texts: list[bytes], copies: list[int], length: int) -> list[list[int]]:
    """For each text, the starts of its ``length``-word phrases that occur more than once."""
    encoded = _symbols(texts)
    automaton = ahocorasick.Automaton()
    phrases = 0
    for text in encoded:
        for start in range(len(text) - length + 1):
            phrase = text[start : start + length]
            if phrase not in automaton:
                automaton.add_word(phrase, phrases)
                phrases += 1
    if not phrases:
        return [[] for _ in texts]
    automaton.make_automaton()
    located = [[(end - length + 1, phrase) for end, phrase in automaton.iter(t)] for t in encoded]
    totals = np.zeros(phrases, np.int64)
    for hits, n in zip(located, copies):
        for _, phrase in hits:
            totals[phrase] += n
    many = (totals > 1).tolist()
    return [[start for start, phrase in hits if many[phrase]] for hits in located]


def _word_units(length: int) -> Units:
    gram = max(1, length * 4 // 7)
    return Units(length, gram, words, word_hashes, lambda tokens, start, end: b" ".join(tokens[start:end]))


def remove_recurring_phrases(
    docs: DataFrame, length: int = 35, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop each word covered by a ``length``-word phrase that also starts elsewhere.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by one space, for every input row.  All occurrences go, the first
    included, and phrases are judged on the input, not on what is left.  A null
    text counts as empty and gives an empty ``kept``; null and repeated ids are
    fine; other columns are ignored.
    """
    texts = with_row_key(docs, id_column, text_column)
    ranges = repeated_windows(texts, _word_units(length), recurring_phrases)
    schema = f"doc_id {docs.schema[id_column].dataType.simpleString()}, n_words long, n_removed long, kept string"

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            counts, removed, kept = [], [], []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                tokens = words(text)
                gone = covered(len(tokens), length, found)
                counts.append(len(tokens))
                removed.append(int(gone.sum()))
                kept.append(b" ".join([w for w, g in zip(tokens, gone.tolist()) if not g] if found else tokens))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    return texts.join(ranges, "row", "left").mapInArrow(remove, schema)


def phrase_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What phrase removal leaves of each document, as counts and a digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return remove_recurring_phrases(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
