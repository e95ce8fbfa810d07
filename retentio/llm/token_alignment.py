"""Align the tokens of two tokenizers over the same texts.

A byte-level BPE (A) and a SentencePiece model (B) both cut a text's bytes.
Offsets where tokens of both end cut the text into groups, and the two tokens
that end there are linked.

The ends of a batch of documents form two sorted lists, which are merged by
merge paths: binary searches on diagonals cut both lists into pieces of equal
work, whatever the lengths of the texts. Each piece finds its common ends on
its own, and a common end whose tokens fall into two pieces is stitched where
they meet.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.llm.text_arrays import text_chunks

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
PIECE_TOKENS = 1 << 16
_SPACE = "▁"
#: How byte-level BPE splits a text before merging: contractions, letters, digits, other signs, white space.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ALIGNED = "doc_id bigint, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"


class Tokenizers:
    """Both tokenizers, sent to workers as file contents and built there once."""

    def __init__(self, byte_bpe: str, pieces: bytes) -> None:
        self.files = byte_bpe, pieces

    def __getstate__(self) -> dict:
        return {"files": self.files}

    @cached_property
    def _byte_texts(self) -> dict[bytes, int]:
        """Bytes of every ordinary token. Printable bytes stand for themselves, the others follow from U+0100."""
        file = json.loads(self.files[0])
        if file["normalizer"] or file["pre_tokenizer"] != {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            raise ValueError("unsupported kind of byte-level BPE")
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(0x100) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(0x100 + n): b for n, b in enumerate(others)}
        special = {token["content"] for token in file["added_tokens"]}
        return {bytes(byte_of[c] for c in token): i
                for token, i in file["model"]["vocab"].items() if token not in special}

    @cached_property
    def byte_bpe(self):
        import tiktoken

        return tiktoken.Encoding("byte-bpe", pat_str=_SPLIT, mergeable_ranks=self._byte_texts, special_tokens={})

    @cached_property
    def pieces(self):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_proto=self.files[1])

    @cached_property
    def a_texts(self) -> list[bytes]:
        texts = [b""] * (max(self._byte_texts.values()) + 1)
        for text, i in self._byte_texts.items():
            texts[i] = text
        return texts

    @cached_property
    def b_texts(self) -> list[bytes]:
        model = self.pieces
        return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else
                model.id_to_piece(i).replace(_SPACE, " ").encode() for i in range(model.get_piece_size())]

    @cached_property
    def pairs(self) -> np.ndarray:
        """All pairs of tokens that can end together, as a << 32 | b in rising order.

        The shorter token of such a pair ends the longer one. So there are not
        many more pairs than both vocabularies have bytes, however large a
        corpus is.
        """
        a_of, b_of = defaultdict(list), defaultdict(list)
        for ids, texts in ((a_of, self.a_texts), (b_of, self.b_texts)):
            for i, text in enumerate(texts):
                ids[text].append(i)
        found = {a << 32 | b for a, text in enumerate(self.a_texts) for k in range(len(text))
                 for b in b_of.get(text[k:], ())}
        found |= {a << 32 | b for b, text in enumerate(self.b_texts) for k in range(len(text))
                  for a in a_of.get(text[k:], ())}
        return np.array(sorted(found), dtype=np.int64)

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids under A and B; none if either does not spell the text with a space before it."""
        if not text:
            return [], []
        spelled = " " + text
        a, b = self.byte_bpe.encode_ordinary(spelled), self.pieces.encode(text)
        data = spelled.encode()
        if b"".join(map(self.a_texts.__getitem__, a)) != data or b"".join(map(self.b_texts.__getitem__, b)) != data:
            return [], []
        return a, b


def load_tokenizers(folder: str | None = None) -> Tokenizers:
    """Both tokenizers from the files in `folder` (by default, the one that TOKENIZER_DIR names)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_BPE_FILE), encoding="utf-8") as byte_bpe, \
            open(os.path.join(folder, PIECE_FILE), "rb") as pieces:
        return Tokenizers(byte_bpe.read(), pieces.read())


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many items of `a` are among the first `diagonals` items of both sorted arrays merged (`a` first in ties)."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        inside = a[middle] <= b[diagonals[open_] - middle - 1]
        low[open_[inside]] = middle[inside] + 1
        high[open_[~inside]] = middle[~inside]
    return low


def common_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Places in `a` and in `b` of the offsets that both rising arrays have."""
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    in_a = merge_path(a, b, diagonals)
    in_b = diagonals - in_a
    found_a, found_b = [], []
    for a0, a1, b0, b1 in zip(in_a, in_a[1:], in_b, in_b[1:]):
        place = np.searchsorted(b[b0:b1], a[a0:a1])
        hit = np.flatnonzero(place < b1 - b0)
        hit = hit[b[b0:b1][place[hit]] == a[a0:a1][hit]]
        found_a.append(hit + a0)
        found_b.append(place[hit] + b0)
    # A common end is parted where a piece ends with A's token and the next one begins with B's.
    met = np.flatnonzero((in_a > 0) & (in_b < len(b)))
    met = met[a[in_a[met] - 1] == b[in_b[met]]]
    found_a.append(in_a[met] - 1)
    found_b.append(in_b[met])
    return np.unique(np.concatenate(found_a)), np.unique(np.concatenate(found_b))


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


def _offsets(sizes: list[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(np.array(sizes, dtype=np.int64)))).astype(np.int64)


def _ids(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.array(ids, dtype=np.int64) for ids in found]), _offsets([len(ids) for ids in found])


def _aligned(both: Tokenizers, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligned documents, a bounded amount of text at a time."""
    a_lengths, b_lengths = (np.array([len(t) for t in texts]) for texts in (both.a_texts, both.b_texts))
    for batch in batches:
        for chunk in text_chunks(batch.column(1)):
            part = batch.slice(chunk.first, len(chunk.offsets) - 1)
            encoded = [both.encode(text) for text in part.column(1).to_pylist()]
            a, a_offsets = _ids([e[0] for e in encoded])
            b, b_offsets = _ids([e[1] for e in encoded])
            in_a, in_b = common_ends(np.cumsum(a_lengths[a]), np.cumsum(b_lengths[b]))
            groups = np.searchsorted(in_a, a_offsets)
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column(0).cast(pa.int64()),
                "a_ids": _lists(a, a_offsets), "b_ids": _lists(b, b_offsets),
                "a_sizes": _lists(np.diff(in_a, prepend=-1), groups),
                "b_sizes": _lists(np.diff(in_b, prepend=-1), groups)})


def align(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Tokens of every whole text under both tokenizers, and the groups that their common ends cut.

    `docs` has doc_id and text. Returns one row per row: doc_id, a_ids and
    b_ids (the tokens in order; special tokens in a text are plain text), and
    a_sizes and b_sizes (how many of them each group has). Null and empty
    texts have no tokens, and neither has a text that the tokens do not spell
    byte for byte. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _aligned(shared.value, batches), _ALIGNED)


class _Groups:
    """Arrays of a batch of aligned documents."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        def flat(name: str) -> tuple[np.ndarray, np.ndarray]:
            column = batch.column(name)
            return np.asarray(column.flatten(), dtype=np.int64), np.asarray(column.offsets, dtype=np.int64)

        (self.a, self.a_offsets), (self.b, self.b_offsets) = flat("a_ids"), flat("b_ids")
        a_sizes, self.offsets = flat("a_sizes")
        self.a_ends, self.b_ends = np.cumsum(a_sizes), np.cumsum(flat("b_sizes")[0])


@lru_cache(maxsize=2)
def _written_ids(n_ids: int) -> list[bytes]:
    """Every id with a comma behind it, then with a bar, then with a semicolon."""
    return [f"{i}{sign}".encode() for sign in ",|;" for i in range(n_ids)]


def _spelled_groups(batch: _Groups) -> Iterator[str]:
    """Hash of every document's groups, written as `a1,a2|b1;a3|b2`; empty without tokens."""
    n_ids = 1 << int(max(batch.a.max(initial=0), batch.b.max(initial=0))).bit_length()
    words = _written_ids(n_ids)
    codes = np.empty(len(batch.a) + len(batch.b), dtype=np.int64)
    a_last, b_last = np.zeros(len(batch.a), dtype=np.int64), np.zeros(len(batch.b), dtype=np.int64)
    a_last[batch.a_ends - 1], b_last[batch.b_ends - 1] = 1, 2
    # Each side of a group is written behind all earlier groups, and B's side behind A's.
    a_sizes, b_sizes = np.diff(batch.a_ends, prepend=0), np.diff(batch.b_ends, prepend=0)
    codes[np.arange(len(batch.a)) + np.repeat(batch.b_ends - b_sizes, a_sizes)] = batch.a + n_ids * a_last
    codes[np.arange(len(batch.b)) + np.repeat(batch.a_ends, b_sizes)] = batch.b + n_ids * b_last
    texts = batch.a_offsets + batch.b_offsets
    for start, end in zip(texts, texts[1:]):
        text = b"".join(map(words.__getitem__, codes[start:end].tolist()))
        yield sha256(text[:-1]).hexdigest() if text else ""


def linked_documents(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Aligned documents in short: doc_id, n_a, n_b, links and groups_sha256.

    A link joins the last tokens of both sides of a group, and is given as the
    place of that pair in `tokenizers.pairs`. Otherwise as `align`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _aligned(shared.value, batches):
            groups = _Groups(part)
            pairs = groups.a[groups.a_ends - 1] << 32 | groups.b[groups.b_ends - 1]
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("doc_id"),
                "n_a": np.diff(groups.a_offsets), "n_b": np.diff(groups.b_offsets),
                "links": _lists(np.searchsorted(shared.value.pairs, pairs), groups.offsets),
                "groups_sha256": list(_spelled_groups(groups))})

    return docs.select("doc_id", "text").mapInArrow(
        rows, "doc_id bigint, n_a bigint, n_b bigint, links array<int>, groups_sha256 string")


def link_report(linked: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Figures of every linked document, from links counted over all of them.

    Returns doc_id, n_a, n_b (tokens), n_groups, n_links, n_best (links whose
    pair is the most frequent one of their B token, ties included), count_sum
    (how often the links' pairs occur in all documents) and groups_sha256.
    `linked` is read twice, so store it first. Zeros and an empty hash stand
    for a document without tokens.
    """
    counted = (linked.select(F.explode("links").alias("pair")).groupBy("pair")
               .agg(F.count(F.lit(1)).alias("n")).toArrow())
    n = np.zeros(len(tokenizers.pairs), dtype=np.int64)
    n[np.asarray(counted.column("pair"))] = np.asarray(counted.column("n"))
    b_ids = tokenizers.pairs & 0xFFFFFFFF
    most = np.zeros(len(tokenizers.b_texts), dtype=np.int64)
    np.maximum.at(most, b_ids, n)
    shared = linked.sparkSession.sparkContext.broadcast((n, n == most[b_ids]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, is_best = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                links = batch.column("links").slice(first, 500)
                offsets = np.asarray(links.offsets, dtype=np.int64)
                pairs = np.asarray(links.flatten())

                def per_doc(values: np.ndarray) -> np.ndarray:
                    return np.diff(np.concatenate(([0], np.cumsum(values)))[offsets - offsets[0]])

                row = batch.slice(first, 500)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": row.column("doc_id"), "n_a": row.column("n_a"), "n_b": row.column("n_b"),
                    "n_groups": np.diff(offsets), "n_links": np.diff(offsets),
                    "n_best": per_doc(is_best[pairs].astype(np.int64)), "count_sum": per_doc(n[pairs]),
                    "groups_sha256": row.column("groups_sha256")})

    return linked.mapInArrow(rows, "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                                   "n_best bigint, count_sum bigint, groups_sha256 string")
