"""Encode texts into SentencePiece ids with the unigram model, and decode ids back.

Pieces and their log scores lie in a double-array trie over UTF-8 bytes. Viterbi
search finds the segmentation with the highest score. Spaces become a marker
character, and as no piece has a marker after another character, every word can be
segmented on its own. Each distinct word of a run of texts is searched once, and all
of them together, one byte position at a time. Long stretches without a space, usual in
Chinese and Japanese, are searched one by one. Characters without a piece fall back to
byte pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import Texts, list_array, span_hashes, text_runs, with_fields
from courtside.session import configure
from courtside.sources.tables import read_table

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# How much less an unknown character scores than the least likely piece.
UNKNOWN_PENALTY = 10.0
# Words of more bytes than this are searched one by one.
LONG_WORD = 128


@dataclass(frozen=True)
class Pieces:
    """A vocabulary as a trie: state ``s`` moves on byte ``b`` to ``base[s] + b`` if that has ``check`` equal to ``s``."""

    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray  # id of the piece that ends in a state, or -1
    score: np.ndarray  # by id
    unknown: float
    bytes_of: tuple[bytes, ...]  # by id, with spaces for markers
    byte_ids: np.ndarray

    @cached_property
    def lists(self) -> tuple[list, ...]:
        """``base``, ``check``, ``piece``, ``score`` and ``byte_ids`` as lists, which are faster to read value by value."""
        return tuple(a.tolist() for a in (self.base, self.check, self.piece, self.score, self.byte_ids))


def build_trie(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(base, check, value)`` arrays of a double-array trie."""
    children: list[dict[int, int]] = [{}]
    ends = [-1]
    for key, value in keys.items():
        node = 0
        for b in key:
            if b not in children[node]:
                children[node][b] = len(children)
                children.append({})
                ends.append(-1)
            node = children[node][b]
        ends[node] = value
    size = 2 * len(children) + 1024
    base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    check[0] = -2
    slot, search_from, pending = {0: 0}, 1, [0]
    for node in pending:
        codes = list(children[node])
        if not codes:
            continue
        if search_from + 4096 > len(check):
            base, check, value = (np.concatenate([a, np.full(size, fill, np.int32)]) for a, fill in ((base, 0), (check, -1), (value, -1)))
        free = check[search_from : search_from + 2048] == -1
        fits = np.logical_and.reduce([free[c : c + 1792] for c in codes])
        start = search_from + (int(fits.argmax()) if fits.any() else 2048)
        # Where the next places are nearly all taken, later searches begin further on.
        if not fits.any() or start > search_from + 1024:
            search_from = start
        base[slot[node]] = start
        for c in codes:
            child = children[node][c]
            slot[child] = start + c
            check[start + c] = slot[node]
            value[start + c] = ends[child]
            pending.append(child)
    return base, check, value


def load_pieces(path: str, ranked: bool = True) -> Pieces:
    """Read a SentencePiece model file with byte pieces.

    The scores of a unigram model are log probabilities (``ranked=False``). Those of
    a merge-based model are negated ranks; they are turned into log scores by Zipf's
    law, by which a piece's frequency is inversely proportional to its rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.vocab_size())
    names = [model.id_to_piece(i) for i in ids]
    score = np.array([model.get_score(i) for i in ids], np.float64)
    if ranked:
        score = -np.log1p(np.maximum(-score, 0))
    score = score.astype(np.float32)
    normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if any(MARKER in names[i].lstrip(MARKER) for i in normal):
        raise ValueError("a piece has a space marker after another character, so words can't be segmented one by one")
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    if not all(model.is_byte(int(i)) for i in byte_ids):
        raise ValueError("the model has no byte pieces")
    bytes_of = [b""] * len(names)
    for i in normal:
        bytes_of[i] = names[i].replace(MARKER, " ").encode()
    for b, i in enumerate(byte_ids):
        bytes_of[i] = bytes([b])
    base, check, piece = build_trie({bytes_of[i]: i for i in normal})
    return Pieces(base, check, piece, score, float(score[normal].min()) - UNKNOWN_PENALTY, tuple(bytes_of), byte_ids)


def _segment_long(p: Pieces, word: bytes) -> np.ndarray:
    """Ids of the best segmentation of one word."""
    base, check, piece, score, byte_ids = p.lists
    n = len(word)
    best, edge_id, edge_from = [0.0] + [-np.inf] * n, [0] * (n + 1), [0] * (n + 1)
    for i, b in enumerate(word):
        here = best[i]
        if here == -np.inf:  # inside a character that a piece covers
            continue
        inner = b & 0xC0 == 0x80
        stop = i + 1 + (b >= 0xC0) + (b >= 0xE0) + (b >= 0xF0)
        single, state, j = False, 0, i
        while not inner and j < n:
            move = base[state] + word[j]
            if check[move] != state:
                break
            state, j = move, j + 1
            k = piece[state]
            if k >= 0:
                single |= j == stop
                if here + score[k] > best[j]:
                    best[j], edge_id[j], edge_from[j] = here + score[k], k, i
        total = here if inner else here + p.unknown
        if (inner or not single) and total > best[i + 1]:
            best[i + 1], edge_id[i + 1], edge_from[i + 1] = total, byte_ids[b], i
    ids, at = [], n
    while at:
        ids.append(edge_id[at])
        at = edge_from[at]
    return np.array(ids[::-1], np.int32)


def _segment(p: Pieces, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the best segmentation of each unit ``data[start:start + length]``, and where each unit's begin."""
    long = lengths > LONG_WORD
    ids, begin = _segment_together(p, data, starts[~long], lengths[~long])
    if not long.any():
        return ids, begin
    alone = [_segment_long(p, data[s : s + n].tobytes()) for s, n in zip(starts[long].tolist(), lengths[long].tolist())]
    place = np.empty(len(lengths), np.int64)
    place[~long], place[long] = np.arange(len(begin) - 1), np.arange(len(alone)) + len(begin) - 1
    return _gathered(np.concatenate([ids, *alone]), np.concatenate([begin, begin[-1] + np.cumsum([len(a) for a in alone])]), place)


def _segment_together(p: Pieces, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_segment`` for short units, all of them at once."""
    order = np.argsort(-lengths, kind="stable")  # units longer than any position are then the first ones
    start, length = starts[order], lengths[order]
    node = np.concatenate([[0], np.cumsum(length + 1)])[:-1]
    best = np.full(int((length + 1).sum()), -np.inf, np.float32)
    best[node] = 0
    edge_id, edge_from = np.zeros(len(best), np.int32), np.zeros(len(best), np.int32)

    def offer(units: np.ndarray, i: int, j: int, ids: np.ndarray, gain: np.ndarray | np.float32) -> None:
        total, at = best[node[units] + i] + gain, node[units] + j
        better = total > best[at]
        at = at[better]
        best[at], edge_id[at], edge_from[at] = total[better], ids[better], i

    longer = np.searchsorted(-length, -np.arange(int(length[0]) + 1 if len(length) else 1), side="left")
    for i in range(int(length[0]) if len(length) else 0):
        units = np.arange(longer[i])
        here = data[start[units] + i]
        inner = (here & 0xC0) == 0x80
        # Positions inside a character are reached by byte pieces only, and left by them at no further cost.
        offer(units[inner], i, i + 1, p.byte_ids[here[inner]], np.float32(0))
        units, first = units[~inner], here[~inner]
        end = i + 1 + (first >= 0xC0).astype(np.int64) + (first >= 0xE0) + (first >= 0xF0)
        single = np.zeros(longer[i], bool)
        alive, state, j = units, np.zeros(len(units), np.int32), i
        stop = np.zeros(longer[i], np.int64)
        stop[units] = end
        while len(alive):
            move = p.base[state] + data[start[alive] + j]
            ok = p.check[move] == state
            alive, state, j = alive[ok], move[ok], j + 1
            ids = p.piece[state]
            done = ids >= 0
            if done.any():
                offer(alive[done], i, j, ids[done], p.score[ids[done]])
                single[alive[done][stop[alive[done]] == j]] = True
            more = alive < longer[j]
            alive, state = alive[more], state[more]
        alone = ~single[units]
        offer(units[alone], i, i + 1, p.byte_ids[first[alone]], np.float32(p.unknown))

    found, at, left = [], length.copy(), np.arange(len(length))
    while len(left):
        k = node[left] + at[left]
        found.append((left, edge_id[k]))
        at[left] = edge_from[k]
        left = left[at[left] > 0]
    counts = np.zeros(len(length), np.int64)
    for units, _ in found:
        counts[order[units]] += 1
    begin = np.concatenate([[0], np.cumsum(counts)])
    out = np.zeros(begin[-1], np.int32)
    for k, (units, ids) in enumerate(found):
        out[begin[order[units] + 1] - 1 - k] = ids
    return out, begin


def _gathered(values: np.ndarray, begin: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked groups of values one after another, and where each begins."""
    sizes = np.diff(begin)[picks]
    first = np.concatenate([[0], np.cumsum(sizes)])
    return values[np.repeat(begin[picks] - first[:-1], sizes) + np.arange(first[-1])], first


def encode_texts(p: Pieces, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, and where each text's begin."""
    sizes = np.diff(texts.bounds)
    some = sizes > 0
    data = np.insert(texts.data, texts.bounds[:-1][some], 32)  # a text starts like a word within it
    bounds = np.concatenate([[0], np.cumsum(sizes + some)])
    # U+2581 itself reads as a space.
    at = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81)) if len(data) > 2 else []
    if len(at):
        data[at] = 32
        gone = np.concatenate([at + 1, at + 2])
        bounds = bounds - np.searchsorted(np.sort(gone), bounds)
        data = np.delete(data, gone)
    space = data == 32
    new = space.copy()
    new[1:] &= ~space[:-1]
    new[bounds[:-1][some]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    unit, kinds = pd.factorize(span_hashes(data, starts, ends))
    example = np.zeros(len(kinds), np.int64)
    example[unit[::-1]] = np.arange(len(unit))[::-1]
    ids, begin = _segment(p, data, starts[example], (ends - starts)[example])
    out, first = _gathered(ids, begin, unit)
    return out, first[np.searchsorted(starts, bounds)]


def decode_ids(p: Pieces, ids: list[int] | np.ndarray) -> str:
    """The text of a sequence of ids; bytes that are no valid UTF-8 become replacement characters."""
    return b"".join([p.bytes_of[i] for i in ids])[1:].decode("utf-8", "replace")


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``docs`` with ``ids`` (array of int, empty for null and empty texts) and ``n_tokens``; clashing columns are replaced."""
    docs = docs.drop("ids", "n_tokens")
    schema = with_fields(docs, docs.columns, "ids array<int>, n_tokens int")
    names, at = [*docs.columns, "ids", "n_tokens"], docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_runs(batch.column(at)):
                ids, first = encode_texts(pieces, texts)
                rows = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns, list_array(ids, first, pa.int32()), pa.array(np.diff(first), pa.int32())], names)

    return docs.mapInArrow(run, schema)


def decode(rows: DataFrame, pieces: Pieces) -> DataFrame:
    """``rows`` with ``decoded``, the text of their ``ids``; null ids give null."""
    rows = rows.drop("decoded")
    schema = with_fields(rows, rows.columns, "decoded string")
    names, at = [*rows.columns, "decoded"], rows.columns.index("ids")
    flat = np.frombuffer(b"".join(pieces.bytes_of), np.uint8)
    begin = np.concatenate([[0], np.cumsum([len(b) for b in pieces.bytes_of])])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for row in batch.column(at):
                if not row.is_valid:
                    texts.append(None)
                    continue
                data, _ = _gathered(flat, begin, row.values.to_numpy())
                texts.append(data[1:].tobytes().decode("utf-8", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return rows.mapInArrow(run, schema)


def model_path(path: str | None = None) -> str:
    """The given model file, or the one in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def document_tokens(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Token ids of every stored document, and whether decoding them gives the text back."""
    configure(spark)
    pieces = load_pieces(model_path(model))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    back = decode(encode(docs, pieces), pieces)
    return back.select("doc_id", "ids", "n_tokens", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))
