"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut the same bytes.  Places where a token of each ends cut the text into the smallest
groups of tokens that cover equal bytes.  They are found by pointer jumping: every token points to
the token of the other side that covers its last byte and so reaches furthest right, and following
two pointers at once doubles the distance each round, until every token points to the last token of
its group.

Two linked tokens end at the same byte, so one spells the end of the other.  There are no more such
pairs than the tokens of both vocabularies have bytes, however large the corpus is; that is what
allows the table of counts to be sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffcast.llm.storage import Steps
from staffcast.llm.tokens import load_tokenizer
from staffcast.llm.words import row_groups, text_buffers

LISTS = ["a_ids", "b_ids", "a_sizes", "b_sizes"]
ALIGNED = "doc_id long, " + ", ".join(f"{c} array<int>" for c in LISTS)
LINKED = ["doc_id", "n_a", "n_b", "groups_sha256", "links"]
REPORTED = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
#: Tokens whose ids are joined into text at a time, and documents whose links are counted together.
SLICE, ROWS = 1 << 18, 256


class BytePieces:
    """A byte-level tokenizer read as text only: special tokens are not recognised."""

    def __init__(self, path: str) -> None:
        self.encoding = load_tokenizer(path).fast
        self.sizes = np.zeros(self.encoding.n_vocab, np.int64)
        for token in self.encoding.token_byte_values():
            self.sizes[self.encoding.encode_single_token(token)] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(" " + text), np.int32)


class SentencePieces:
    """A SentencePiece model that puts a space before the text."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(i) for i in range(size)]
        self.bytes = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.array([len(b) for b in self.bytes], np.int64)

    def encode(self, text: str) -> np.ndarray | None:
        """Token ids, or none if they spell anything but the text with a space before it."""
        ids = self.model.encode(text, num_threads=1)
        if b"".join([self.bytes[i] for i in ids]) != b" " + text.encode():
            return None
        return np.array(ids, np.int32)


@lru_cache(maxsize=2)
def _tokenizers(path_a: str, path_b: str) -> tuple[BytePieces, SentencePieces]:
    return BytePieces(path_a), SentencePieces(path_b)


def last_tokens(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of A and of B, the last A token of its group.

    ``ends`` are the byte places where tokens end, rising, with the same last place.
    """
    n = len(ends_a)
    cover = np.searchsorted(ends_b, ends_a)
    points = np.concatenate([np.where(ends_b[cover] == ends_a, np.arange(n), n + cover), np.searchsorted(ends_a, ends_b)])
    while True:
        further = points[points]
        if np.array_equal(further, points):
            return points[:n], points[n:]
        points = further


def _run_lengths(labels: np.ndarray) -> np.ndarray:
    change = np.flatnonzero(labels[1:] != labels[:-1]) + 1
    return np.diff(np.concatenate([[0], change, [len(labels)]])) if len(labels) else np.zeros(0, np.int64)


def _lists(values: list[np.ndarray], counts: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(np.int32)))


def _align(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    a, b = _tokenizers(path_a, path_b)
    none = np.zeros(0, np.int32)
    for batch in batches:
        offsets, _ = text_buffers(batch.column(1))
        for row, stop in row_groups(offsets):
            ids_a, ids_b = [], []
            for text in batch.column(1).slice(row, stop - row).to_pylist():
                found = b.encode(text) if text else None
                ids_b.append(none if found is None else found)
                ids_a.append(none if found is None else a.encode(text))
            # Texts lie one behind the other: where one ends, tokens of both sides end.
            ends_a, ends_b = (np.cumsum(side.sizes[np.concatenate(ids)]) for side, ids in ((a, ids_a), (b, ids_b)))
            last_a, last_b = last_tokens(ends_a, ends_b) if len(ends_a) else (none, none)
            sizes = [_run_lengths(last_a), _run_lengths(last_b)]
            counts = [np.array([len(x) for x in ids], np.int64) for ids in (ids_a, ids_b)]
            groups = np.diff(np.searchsorted(np.cumsum(sizes[0]), np.concatenate([[0], np.cumsum(counts[0])]), "right"))
            yield pa.record_batch(
                [batch.column(0).slice(row, stop - row), _lists(ids_a, counts[0]), _lists(ids_b, counts[1]), _lists([sizes[0]], groups), _lists([sizes[1]], groups)],
                ["doc_id", *LISTS],
            )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def align_tokens(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``doc_id, a_ids, b_ids, a_sizes, b_sizes`` for every row of ``docs(doc_id, text)``.

    ``path_a`` names a byte-level tokenizer's JSON file, ``path_b`` a SentencePiece model; both see
    the text with a space before it, and strings of special tokens are plain text.  The n-th group
    holds the next ``a_sizes[n]`` tokens of A and the next ``b_sizes[n]`` of B.  Null and empty
    texts, and texts that B's tokens do not spell byte for byte, have empty lists.  Repeated rows
    are all returned; other columns are ignored.
    """
    return _texts(docs).mapInArrow(lambda batches: _align(batches, path_a, path_b), ALIGNED)


@lru_cache(maxsize=1)
def _written_ids(size: int) -> list[str]:
    """Every id in decimal, followed by nothing, ``,``, ``|`` and ``;``."""
    return [f"{i}{mark}" for i in range(size) for mark in ("", ",", "|", ";")]


def groups_digest(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """SHA-256 of the groups written as ``a1,a2|b1;a3|b2``; empty without tokens."""
    if not len(a):
        return ""
    last = [np.zeros(len(ids), np.int64) for ids in (a, b)]
    for ends, sizes in zip(last, (a_sizes, b_sizes)):
        ends[np.cumsum(sizes) - 1] = 1
    # Places of A's tokens are shifted by the B tokens of earlier groups, and the other way round.
    place_a = np.arange(len(a)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)
    place_b = np.arange(len(b)) + np.repeat(np.cumsum(a_sizes), b_sizes)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[place_a], codes[place_b] = 4 * a + 1 + last[0], 4 * b + 1 + 2 * last[1]
    codes[-1] -= 3
    names = _written_ids(1 << max(16, int(max(a.max(), b.max())).bit_length()))
    digest = sha256()
    for start in range(0, len(codes), SLICE):
        digest.update("".join([names[c] for c in codes[start : start + SLICE].tolist()]).encode())
    return digest.hexdigest()


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes, digest and links of aligned documents.  A link is the pair of ids that ends a group,
    B's id in the upper half of 64 bits."""
    for batch in batches:
        sizes, digests, links = np.zeros((2, batch.num_rows), np.int64), [], []
        for row in range(batch.num_rows):
            a, b, a_sizes, b_sizes = (batch.column(c)[row].values.to_numpy().astype(np.int64) for c in LISTS)
            sizes[:, row] = len(a), len(b)
            digests.append(groups_digest(a, b, a_sizes, b_sizes))
            links.append(((b[np.cumsum(b_sizes) - 1] << 32) | a[np.cumsum(a_sizes) - 1]).tobytes())
        yield pa.record_batch([batch.column(0), *map(pa.array, sizes), pa.array(digests, pa.string()), pa.array(links, pa.binary())], LINKED)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, ROWS):
            pairs, n = np.unique(np.frombuffer(b"".join(batch.column(0).slice(row, ROWS).to_pylist()), np.int64), return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(n)], ["pair", "n"])


def alignment_report(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` of aligned documents.

    Documents, paths and odd texts are those of :func:`align_tokens`.  A link joins the two tokens
    that end a group, and its count is that of its pair of ids in the whole corpus.  ``n_best``
    counts links whose count is the highest of their B id, ties included.  ``groups_sha256``
    digests the groups written as ``a1,a2|b1;a3|b2,b3``; it is empty without tokens.
    """
    schema = "doc_id long, n_a long, n_b long, groups_sha256 string, links binary"
    linked = _texts(docs).mapInArrow(lambda batches: _links(_align(batches, path_a, path_b)), schema)
    linked = Steps(docs.sparkSession, "alignment").write(linked, "links", compression="zstd")
    counts = linked.select("links").mapInArrow(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    order = np.argsort(counts["pair"].to_numpy())
    pair, n = counts["pair"].to_numpy()[order], counts["n"].to_numpy()[order]
    first = np.flatnonzero(np.diff(pair >> 32, prepend=-1))
    top = np.repeat(np.maximum.reduceat(n, first), np.diff(np.append(first, len(n)))) if len(n) else n
    table = docs.sparkSession.sparkContext.broadcast((pair, n, n == top))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = table.value
        for batch in batches:
            numbers = np.zeros((4, batch.num_rows), np.int64)
            for row, links in enumerate(batch.column(4)):
                found = np.searchsorted(pair, np.frombuffer(links.as_py(), np.int64))
                numbers[:, row] = len(found), len(found), best[found].sum(), n[found].sum()
            yield pa.record_batch([*(batch.column(k) for k in range(3)), *map(pa.array, numbers), batch.column(3)], REPORTED)

    return linked.mapInArrow(describe, ", ".join(f"{c} long" for c in REPORTED[:-1]) + ", groups_sha256 string")
