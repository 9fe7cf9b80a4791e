"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model is compiled into three parts that are composed with each text: the
normaliser (a space in front, spaces become ``▁``), the pieces, and the byte
fallback for characters that no piece holds. A state of the transducer is a
position and the piece that ended there. An arc to the next piece weighs 0 if
byte-pair merging keeps the two pieces apart, and is infinite if merging would
cross between them. A sequence of pieces is what merging gives exactly when each
neighbouring pair is, so the tropical shortest path has weight 0, is unique,
and equals the model's own encoding.

No piece continues over the start of a run of ``▁``, so a text is cut there and
each distinct unit is composed once per worker.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marketlens.llm.byte_pairs import in_parts
from marketlens.llm.staging import whole_text, without

MARK = "▁"
RUNS = re.compile(f"{MARK}+[^{MARK}]*")
BYTE = re.compile("<0x([0-9A-F]{2})>")


def spellings(model_file: str) -> list[bytes]:
    """The bytes that each id stands for."""
    processor = SentencePieceProcessor(model_file=model_file)
    spelled = []
    for i in range(processor.vocab_size()):
        piece = processor.id_to_piece(i)
        if processor.is_byte(i):
            spelled.append(bytes([int(BYTE.fullmatch(piece)[1], 16)]))
        else:
            spelled.append(b"" if processor.is_control(i) or processor.is_unknown(i) else piece.replace(MARK, " ").encode())
    return spelled


class Units(dict):
    """Ids by unit, composed when first asked for."""

    def __init__(self, compose: Callable[[str], bytes], older: dict[str, bytes]):
        self.compose, self.older = compose, older

    def __missing__(self, unit: str) -> bytes:
        ids = self.older.get(unit)
        self[unit] = ids = self.compose(MARK + unit) if ids is None else ids
        return ids


class Transducer:
    """Pieces, byte fallback and merge order of one byte-pair model."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes: dict[int, int] = {}
        for i in range(processor.vocab_size()):
            piece = processor.id_to_piece(i)
            if processor.is_byte(i):
                self.bytes[int(BYTE.fullmatch(piece)[1], 16)] = i
            elif not processor.is_control(i) and not processor.is_unknown(i):
                self.ids[piece], self.scores[piece] = i, processor.get_score(i)
        if any(MARK in p.lstrip(MARK) for p in self.ids):
            raise ValueError("pieces of this model continue over spaces")
        self.prefixes = {p[:i] for p in self.ids for i in range(1, len(p))}
        self.beside = {p[i : i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.apart: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, bytes] = {}
        self.units = Units(self.compose, {})

    def keeps_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging the joined pair ends with just these two pieces."""
        parts, scores = [*"".join(pair)], self.scores
        met = len(pair[0])  # characters before the seam
        apart = "".join(pair) not in scores
        while apart and len(parts) > 1:
            joined = [scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            before = sum(map(len, parts[:at]))
            apart = not before < met < before + len(parts[at])
        self.apart[pair] = apart = apart and len(parts) == 2
        return apart

    def compose(self, unit: str) -> bytes:
        """Ids of one unit, part by part.

        Where two characters stand side by side in no piece, nothing can merge
        across, so the unit is cut there. Words then share their parts whatever
        punctuation follows them.
        """
        beside, known, start, path = self.beside, self.parts, 0, b""
        for end in range(1, len(unit) + 1):
            if unit[end - 1 : end + 1] not in beside:
                part, start = unit[start:end], end
                if len(part) == len(unit):
                    return self.shortest_path(unit)
                if part[0] == MARK:
                    path += self.units[part[1:]]
                else:
                    if part not in known:
                        known[part] = self.shortest_path(part)
                    path += known[part]
        return path

    def shortest_path(self, part: str) -> bytes:
        """Ids on the path of weight 0 through one part.

        Arcs with the longest pieces are followed first. At most one piece ends at
        each position on paths of weight 0, so a position is entered only once.
        """
        ids, prefixes, apart, n = self.ids, self.prefixes, self.apart, len(part)
        ended: list[str | None] = [""] + [None] * n  # the piece that ends at each position
        arcs, at = [], 0
        while at < n:
            for end in range(at + 1, n + 1):
                piece = part[at:end]
                if piece in ids or end == at + 1:
                    arcs.append((at, piece))
                if piece not in prefixes:
                    break
            fits = False
            while not fits:
                start, piece = arcs.pop()
                at = start + len(piece)
                if ended[at] is None:
                    pair = ended[start], piece
                    fits = apart.get(pair)
                    if fits is None:
                        fits = not start or self.keeps_apart(pair)
            ended[at] = piece
        path: list[int] = []
        while n:
            piece = ended[n]
            n -= len(piece)
            path += [ids[piece]] if piece in ids else [self.bytes[b] for b in reversed(piece.encode())]
        return array("i", path[::-1]).tobytes()

    def encode(self, text: str, held_units: int = 400_000) -> np.ndarray:
        """Ids of a whole text. Units are held until ``held_units`` newer ones were seen."""
        if not text:
            return np.empty(0, dtype=np.int32)
        known = self.units  # by what follows the first mark
        if "  " in text or MARK in text or text[0] == " ":
            parts = [unit[1:] for unit in RUNS.findall(MARK + text.replace(" ", MARK))]
        else:
            parts = text.split(" ")
        ids = np.frombuffer(b"".join(map(known.__getitem__, parts)), dtype=np.int32)
        if len(known) > held_units:
            self.units = Units(self.compose, dict(known))
        for held in (self.apart, self.parts):
            if len(held) > held_units:
                held.clear()
        return ids


_transducers: dict[int, Transducer] = {}


def _compiled(model) -> Transducer:
    """The transducer of a broadcast model, compiled once per worker."""
    key = hash(model.value)
    if key not in _transducers:
        _transducers[key] = Transducer(model.value)
    return _transducers[key]


def _sent(docs: DataFrame, model_file: str):
    with open(model_file, "rb") as source:
        return docs.sparkSession.sparkContext.broadcast(source.read())


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``piece_ids``, the ids of the whole text, for a byte-pair model.

    A null or empty text has no ids. Characters unknown to the model are
    spelled as bytes. An input column of this name gives way.
    """
    model = _sent(docs, model_file)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _compiled(model)
        for texts in in_parts(batches, pc.binary_length):
            ids = [transducer.encode(t.as_py()) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return without(docs, "piece_ids").withColumn("piece_ids", encode(whole_text()))


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``piece_ids`` spell; null ids spell nothing.

    Decoding gives the encoded text back, but that a ``▁`` in it becomes a space.
    It takes a lookup for each id, which needs no Python worker beside the encoding ones.
    """
    spelled = F.split(F.lit(" ".join(s.hex() for s in spellings(model_file))), " ")  # some ids are parts of characters
    text = F.make_valid_utf8(F.unhex(F.array_join(F.transform("piece_ids", lambda i: F.get(spelled, i)), "")).cast("string"))
    return without(encoded, "decoded").withColumn("decoded", F.coalesce(F.regexp_replace(text, "^ ", ""), F.lit("")))
