"""Encode texts into SentencePiece ids and decode them again.

The vocabulary's pieces are found with a suffix array: the distinct words of a
batch are laid end to end, their suffixes sorted, and every piece located by
binary search, which gives the range of all its occurrences. These edges, put in
order of their position, say which stretches of a word are pieces. The relaxation
then joins neighbouring stretches in all words at once, always the pair whose piece has the best score (the
first such pair on a tie), until no two neighbours form a piece. That order is what byte-pair
models are trained for; a best sum of scores would give other ids.

A word here is a run of spaces with the text up to the next space. No piece
reaches over such a border, so each distinct word is encoded once per task.
Characters that the vocabulary lacks become their UTF-8 bytes.

Edge cases: a NULL or empty text has no pieces and decodes to an empty text.
Texts are encoded whole, whatever their length. A text that itself holds the
space mark U+2581 decodes with a space in its place, which ``round_trip`` shows.
"""

from __future__ import annotations

import heapq
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from cadastral.llm.words import table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Sorts after every character of a text.
LAST = "\U0010ffff"
MODEL_FILE = "piece_bpe_32k.model"
#: Characters from which a word is encoded by itself.
LONG_WORD = 64
#: Characters of new words that are indexed at a time, and words a task remembers.
INDEX_CHARACTERS = 200_000
REMEMBERED = 400_000


@dataclass
class Vocabulary:
    """Pieces by id: their text (None for a byte or a control piece) and score; and the ids of the 256 bytes."""

    pieces: list[str | None]
    scores: list[float]
    byte_ids: list[int]

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in ids]
        return cls(
            [None if s else model.id_to_piece(i) for i, s in zip(ids, special, strict=True)],
            [model.get_score(i) for i in ids],
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
        )

    @cached_property
    def longest(self) -> int:
        return max(len(p) for p in self.pieces if p)

    @cached_property
    def sorted_pieces(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the text pieces, their first and last possible suffix."""
        ids = np.array([i for i, p in enumerate(self.pieces) if p])
        texts = [self.pieces[i] for i in ids]
        kind = f"U{self.longest}"
        return ids, np.array(texts, kind), np.array([t + LAST * (self.longest - len(t)) for t in texts], kind)

    @cached_property
    def ranked_scores(self) -> np.ndarray:
        """The scores by id; one more entry, which -1 finds, is lower than all."""
        return np.array([*self.scores, -np.inf])

    @cached_property
    def piece_bytes(self) -> list[bytes]:
        out = [(p or "").replace(SPACE, " ").encode() for p in self.pieces]
        for b, i in enumerate(self.byte_ids):
            out[i] = bytes([b])
        return out


def find_edges(joined: str, vocabulary: Vocabulary) -> np.ndarray:
    """The piece that begins at each place (row) with each length (column), or -1."""
    width = vocabulary.longest
    letters = np.frombuffer((joined + "\0" * width).encode("utf-32-le"), np.uint32)
    suffixes = np.lib.stride_tricks.sliding_window_view(letters, width)[: len(joined)]
    suffixes = np.ascontiguousarray(suffixes).view(f"U{width}").ravel()
    order = np.argsort(suffixes, kind="stable")
    ranked = suffixes[order]
    ids, lowest, highest = vocabulary.sorted_pieces
    first, last = np.searchsorted(ranked, lowest, "left"), np.searchsorted(ranked, highest, "right")
    counts = last - first
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = order[np.repeat(first, counts) + within]
    edges = np.full((len(joined), width + 1), -1, np.int32)
    edges[start, np.repeat(np.char.str_len(lowest), counts)] = np.repeat(ids, counts)
    return edges


def relax(lengths: np.ndarray, begins: np.ndarray, edges: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the best neighbours in every word, round by round; the (starts, stops) that remain.

    A word is left out of further rounds as soon as no two of its neighbours form a piece.
    """
    word = np.repeat(np.arange(len(lengths)), lengths)
    start = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(begins, lengths)
    stop, done = start + 1, []
    while len(word):
        heads = np.flatnonzero(np.diff(word, prepend=-1))
        rank = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(word)))
        length = np.append(stop[1:] - start[:-1], 0)
        length[heads[1:] - 1] = 0
        length[length >= edges.shape[1]] = 0
        # No piece has length 0, and the last score stands for no piece.
        score = scores[edges[start, length]]
        best = np.maximum.reduceat(score, heads)
        joins = best > scores[-1]
        pairs = np.flatnonzero((score == best[rank]) & joins[rank])
        pairs = pairs[np.diff(rank[pairs], prepend=-1) > 0]
        stop[pairs] = stop[pairs + 1]
        left = joins[rank]
        done.append((start[~left], stop[~left]))
        left[pairs + 1] = False
        word, start, stop = word[left], start[left], stop[left]
    starts, stops = (np.concatenate(part) for part in zip(*done, strict=True))
    order = np.argsort(starts)
    return starts[order], stops[order]


def relax_long(begin: int, end: int, edges: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same for a single long word, with its pairs in a queue instead of rounds."""
    size, longest, piece, score = end - begin, edges.shape[1] - 1, edges[begin:end].item, scores.item
    after, before = array("q", range(1, size + 1)), array("q", range(-1, size))

    def pair(start: int, stop: int) -> None:
        if stop - start <= longest and (p := piece(start, stop - start)) >= 0:
            heapq.heappush(queue, (-score(p), start, stop))

    queue: list[tuple[float, int, int]] = []
    for i in range(size - 1):
        pair(i, i + 2)
    while queue:
        _, start, stop = heapq.heappop(queue)
        middle = after[start]
        # Only a pair that still consists of two neighbours may join; a joined place has no way on.
        if middle in (0, stop) or after[middle] != stop:
            continue
        after[middle] = 0
        after[start], before[stop] = stop, start
        if start:
            pair(before[start], stop)
        if stop < size:
            pair(start, after[stop])
    stops = np.array(after)
    starts = np.flatnonzero(stops)
    return starts + begin, stops[starts] + begin


def encode_words(words: list[str], vocabulary: Vocabulary) -> Iterator[tuple[str, list[int]]]:
    """The ids of each word, all words indexed together."""
    joined = "\0".join(words)
    edges, scores = find_edges(joined, vocabulary), vocabulary.ranked_scores
    lengths = np.array([len(w) for w in words])
    begins = np.cumsum(lengths + 1) - lengths - 1
    short = lengths <= LONG_WORD
    parts = [relax(lengths[short], begins[short], edges, scores)] if short.any() else []
    parts += [relax_long(begins[i], begins[i] + lengths[i], edges, scores) for i in np.flatnonzero(~short)]
    starts, stops = (np.concatenate(part) for part in zip(*parts, strict=True))
    order = np.argsort(starts)
    starts, stops = starts[order], stops[order]
    found = edges[starts, stops - starts]
    pieces = found.tolist()
    ends = np.searchsorted(starts, begins + lengths)
    unknown = np.add.reduceat(found < 0, np.append(0, ends[:-1])) > 0
    first = 0
    for word, end, bytes_needed in zip(words, ends.tolist(), unknown.tolist(), strict=True):
        ids = pieces[first:end]
        if bytes_needed:
            places = starts[first:end].tolist()
            ids = [i for p, s in zip(ids, places, strict=True) for i in ([p] if p >= 0 else map(vocabulary.byte_ids.__getitem__, joined[s].encode()))]
        yield word, ids
        first = end


class Encoder:
    """Encodes texts and remembers the words it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.known: dict[str, list[int]] = {}

    def learn(self, words: set[str]) -> None:
        part: list[str] = []
        held = 0
        for word in words:
            part.append(word)
            held += len(word)
            if held >= INDEX_CHARACTERS:
                self.known.update(encode_words(part, self.vocabulary))
                part, held = [], 0
        if part:
            self.known.update(encode_words(part, self.vocabulary))

    def encode(self, texts: list[str]) -> list[list[int]]:
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn({w for words in split for w in words}.difference(self.known))
        return [list(chain.from_iterable(map(self.known.__getitem__, words))) for words in split]


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of the ids, without the space that encoding puts in front."""
    return b"".join(map(vocabulary.piece_bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _worker(vocabulary: Vocabulary) -> Callable:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            place = 0
            while place < batch.num_rows:
                texts, held = [], 0
                while place + len(texts) < batch.num_rows and held < 2_000_000:
                    texts.append(batch.column("text")[place + len(texts)].as_py() or "")
                    held += len(texts[-1])
                ids = encoder.encode(texts)
                same = [decode(i, vocabulary) == t for i, t in zip(ids, texts, strict=True)]
                rest = batch.slice(place, len(texts)).drop_columns(["text"])
                place += len(texts)
                yield pa.RecordBatch.from_arrays(
                    [*rest.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(same)],
                    names=[*rest.schema.names, "piece_ids", "round_trip"],
                )

    return work


def encode_documents(documents: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, piece_ids, round_trip) for every document row.

    ``model_file`` is a byte-pair SentencePiece model with byte fallback that
    leaves texts as they are. The driver reads it and sends the vocabulary with
    the tasks, so executors need no copy.
    """
    rows = documents.selectExpr(f"`{doc_id}` AS doc_id", f"`{text}` AS text")
    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInArrow(_worker(Vocabulary.from_file(model_file)), f"doc_id {kind}, piece_ids array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's piece ids, their number, and whether decoding gives the text back.

    ``tokenizer_dir`` holds the model file; by default, TOKENIZER_DIR names it.
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_documents(table(spark, source_dir, "documents"), model)
    return encoded.selectExpr("doc_id", "CAST(size(piece_ids) AS BIGINT) AS n_pieces", "piece_ids", "round_trip")
