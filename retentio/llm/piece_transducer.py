"""Encode texts into SentencePiece ids, and back, with a weighted transducer.

The model is compiled into three transducers that are composed with each
input: the normaliser (a leading space, spaces as a visible mark), the pieces,
and the byte fallback for characters without a piece. The encoding is the
shortest path through the result in the tropical semiring.

In a BPE model the weight sits on pairs of neighbouring pieces: zero when the
merge rules leave the pair as it is, infinite otherwise. Exactly one path has
finite weight, and it is the encoding that the merge rules produce.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
_BPE = 2
_UNKNOWN, _BYTE = 2, 6
#: Shortest paths, and pairs of pieces, that a worker remembers while it runs a task.
_REMEMBERED = 150_000


class PieceModel(NamedTuple):
    """What encoding needs of a SentencePiece model file."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: dict[int, int]
    unknown_id: int
    leading_space: bool
    texts: list[bytes]


def default_model_path() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def load_model(path: str) -> PieceModel:
    """Read a SentencePiece model of type BPE.

    The normaliser must keep characters and repeated spaces as they are.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    rules = proto.normalizer_spec
    if (proto.trainer_spec.model_type != _BPE or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces or not rules.escape_whitespaces
            or proto.trainer_spec.treat_whitespace_as_suffix):
        raise ValueError(f"unsupported kind of SentencePiece model: {path}")
    scores, ids, byte_ids, texts, unknown = {}, {}, {}, [], 0
    for i, piece in enumerate(proto.pieces):
        text = b""
        if piece.type == _BYTE:
            byte_ids[int(piece.piece[3:5], 16)] = i
            text = bytes([int(piece.piece[3:5], 16)])
        elif piece.type == _UNKNOWN:
            unknown = i
            text = proto.trainer_spec.unk_surface.encode()
        elif piece.type == 1:
            scores[piece.piece] = piece.score
            ids[piece.piece] = i
            text = piece.piece.replace(SPACE, " ").encode()
        texts.append(text)
    return PieceModel(scores, ids, byte_ids, unknown, rules.add_dummy_prefix, texts)


class PieceTransducer:
    """Composition of normaliser, pieces and byte fallback, searched for shortest paths."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        #: States of the piece transducer: every beginning of a piece, and whether it is one.
        self.beginnings = {p[:n]: False for p in model.scores for n in range(1, len(p))}
        self.beginnings |= dict.fromkeys(model.scores, True)
        joined = {c for p in model.scores if len(p) > 1 for c in p}
        alone = re.escape("".join(c for c in "\n\t\r" if c not in joined))
        inner_space = any(SPACE in p.lstrip(SPACE) for p in model.scores)
        #: No piece reaches across the parts this finds, so each has a shortest path of its own.
        self.parts = re.compile(
            "(?s).+" if inner_space else
            f"{SPACE}*[^{SPACE}{alone}]+|{SPACE}+" + (f"|[{alone}]" if alone else ""))
        self.pairs: dict[tuple[str, str], float] = {}
        self.paths: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Ids of the text's pieces as 32-bit integers; an empty text has none."""
        if not text:
            return b""
        text = (SPACE if self.model.leading_space else "") + text.replace(" ", SPACE)
        paths = self.paths
        found = []
        for part in self.parts.findall(text):
            ids = paths.get(part)
            if ids is None:
                if len(paths) >= _REMEMBERED:
                    paths.clear()
                ids = paths[part] = self._ids(self.shortest_path(part))
            found.append(ids)
        return b"".join(found)

    def decode(self, ids: np.ndarray) -> str:
        """The text that these pieces spell, without the leading space added before encoding."""
        data = b"".join(map(self.model.texts.__getitem__, ids.tolist()))
        if self.model.leading_space and data.startswith(b" "):
            data = data[1:]
        return data.decode(errors="replace")

    def shortest_path(self, text: str) -> list[str]:
        """Pieces on the path of finite weight; characters without a piece stand alone.

        Longer pieces are tried first. A place from which no path goes on is
        not entered again: only one path of finite weight leads to any place.
        """
        path: list[str] = []
        dead = set()
        at, end = 0, len(text)
        piece = self._longest_piece(text, 0)
        while at < end:
            while piece and (at + len(piece) in dead
                             or path and self._pair_weight(path[-1], piece) > 0):
                piece = self._shorter_piece(piece)
            if piece:
                path.append(piece)
                at += len(piece)
                piece = self._longest_piece(text, at)
            else:
                dead.add(at)
                piece = path.pop()
                at -= len(piece)
                piece = self._shorter_piece(piece)
        return path

    def _longest_piece(self, text: str, at: int) -> str:
        """The longest piece that begins here, or else the one character."""
        beginnings = self.beginnings
        found = text[at:at + 1]
        for end in range(at + 1, len(text) + 1):
            is_piece = beginnings.get(text[at:end])
            if is_piece is None:
                break
            if is_piece:
                found = text[at:end]
        return found

    def _shorter_piece(self, piece: str) -> str:
        """The next shorter piece with the same beginning; empty after one character."""
        for size in range(len(piece) - 1, 0, -1):
            if size == 1 or piece[:size] in self.model.scores:
                return piece[:size]
        return ""

    def _pair_weight(self, left: str, right: str) -> float:
        """Zero if merging the characters of both pieces gives these two pieces again."""
        weight = self.pairs.get((left, right))
        if weight is None:
            if len(self.pairs) >= _REMEMBERED:
                self.pairs.clear()
            weight = 0.0 if self._merged(left + right) == [left, right] else math.inf
            self.pairs[left, right] = weight
        return weight

    def _merged(self, text: str) -> list[str]:
        """Merge the best-scored neighbours, leftmost first, until no merge is left."""
        scores = self.model.scores
        parts = list(text)
        gains = [scores.get(a + b, -math.inf) for a, b in zip(parts, parts[1:])]
        while gains and (best := max(gains)) > -math.inf:
            at = gains.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del gains[at]
            if at:
                gains[at - 1] = scores.get(parts[at - 1] + parts[at], -math.inf)
            if at < len(gains):
                gains[at] = scores.get(parts[at] + parts[at + 1], -math.inf)
        return parts

    def _ids(self, path: list[str]) -> bytes:
        ids: list[int] = []
        for piece in path:
            if piece in self.model.ids:
                ids.append(self.model.ids[piece])
            elif self.model.byte_ids:
                ids += [self.model.byte_ids[b] for b in piece.encode()]
            else:
                ids.append(self.model.unknown_id)
        return array("i", ids).tobytes()


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of every whole text, checked by decoding them again.

    `docs` has doc_id and text. Returns doc_id, ids (array of int), n_ids and
    round_trip: whether the ids decode to exactly the text. That fails only
    for texts that hold the mark for spaces itself. A null or empty text has
    no ids and round_trip true. Other columns are not read. The model file is
    read once, where the job is started.
    """
    model = load_model(model_path or default_model_path())
    shared = docs.sparkSession.sparkContext.broadcast(PieceTransducer(model))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                encoded = [np.frombuffer(transducer.encode(t), np.int32) for t in texts]
                sizes = np.array([len(e) for e in encoded], dtype=np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0).cast(pa.int64()),
                    "ids": pa.ListArray.from_arrays(
                        np.concatenate(([0], np.cumsum(sizes))).astype(np.int32),
                        np.concatenate(encoded)),
                    "n_ids": sizes,
                    "round_trip": [transducer.decode(e) == t for e, t in zip(encoded, texts)]})
        # Workers outlive their tasks, and other stages need the memory.
        transducer.paths.clear()
        transducer.pairs.clear()
        pa.default_memory_pool().release_unused()

    return docs.select("doc_id", "text").mapInArrow(
        encode, "doc_id bigint, ids array<int>, n_ids bigint, round_trip boolean")
