"""Encoding and decoding with a SentencePiece model of merge type, by backtracking over longest matches.

Merging pairs in the order of their scores gives one segmentation of a text. A sequence of pieces is
that segmentation exactly when every two neighbours survive being merged anew on their own. So the
encoder walks forward over the longest matching pieces, checks each against its left neighbour, and
steps back to a shorter piece where none fits; a position that once led nowhere is not tried again.
"""

from __future__ import annotations

import re
from array import array
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from .chunk_tables import ChunkTable, take_runs
from .text_arrays import slices

SPACE = "▁"
_RUNS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Kinds of vocabulary entries in the model file.
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_MAX_PAIRS = 1_000_000
_NONE = -1


class PieceCodec:
    """Encoder and decoder for one model: merge type, byte fallback, unchanged text with a space put before it."""

    def __init__(self, serialized: bytes):
        model = model_format.ModelProto()
        model.ParseFromString(serialized)
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback:
            raise ValueError("the model must be of merge type with byte fallback")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix:
            raise ValueError("the model must leave the text as it is, but for a leading space")
        self.score, self.id = {}, {}
        self.byte = [0] * 256
        surface = []
        for i, piece in enumerate(model.pieces):
            text = b""
            if piece.type == _BYTE:
                self.byte[int(piece.piece[3:-1], 16)] = i
                text = bytes([int(piece.piece[3:-1], 16)])
            elif piece.type == _NORMAL:
                self.score[piece.piece], self.id[piece.piece] = piece.score, i
                text = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == _UNKNOWN:
                text = " ⁇ ".encode()
            elif piece.type == _CONTROL and piece.piece == (model.trainer_spec.eos_piece or "</s>"):
                self.end = i
            surface.append(text)
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.score):
            raise ValueError("no piece may hold a line feed, or a space after another character")
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.length = np.array([len(s) for s in surface])
        self.start = np.cumsum(self.length) - self.length
        # Pieces that merging can make, the longest shorter one that each begins with, and their lengths.
        self.size = [len(p.piece) for p in model.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id.items():
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, i)
        self.automaton.make_automaton()
        self.shorter = [_NONE] * len(self.size)
        for piece, i in self.id.items():
            starts = (piece[:n] for n in range(len(piece) - 1, 0, -1))
            self.shorter[i] = next((self.automaton.get(s) for s in starts if s in self.automaton), _NONE)
        self.text = [p.piece for p in model.pieces]
        within = {b for p in self.id for a, b in zip(p, p[1:]) if a.isalnum()}
        self.closing = "".join(set(".,;:!?") - within)  # no piece joins these to a word before them
        self.agree: dict[int, bool] = {}
        self.table = ChunkTable(self._encode_words)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: best score first, leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, pair: int) -> bool:
        """Whether two pieces, given as left id * 2**32 + right id, stay as they are when merged anew."""
        if len(self.agree) > _MAX_PAIRS:
            self.agree.clear()
        left, right = self.text[pair >> 32], self.text[pair & 0xFFFFFFFF]
        self.agree[pair] = known = self.merged(left + right) == [left, right]
        return known

    def _encode_words(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks. A word with closing punctuation takes over the ids of the bare word."""
        known: dict[str, list[int]] = {}
        marks: dict[str, list[int]] = {}  # apart, as a mark has no space put before it
        ids, length = array("i"), []
        for chunk in chunks:
            word = chunk.rstrip(self.closing)
            if not (word and word[-1].isalnum()):
                word = chunk
            if (own := known.get(word)) is None:
                own = known[word] = self._walk(word if word[0] in (SPACE, "\n") else SPACE + word)
            ids.extend(own)
            length.append(len(own))
            if word is not chunk and len(word) < len(chunk):
                mark = chunk[len(word) :]
                if (own := marks.get(mark)) is None:
                    own = marks[mark] = self._walk(mark)
                ids.extend(own)
                length[-1] += len(own)
        return np.frombuffer(ids, np.int32), np.array(length, np.int64)

    def _walk(self, text: str) -> list[int]:
        longest = [_NONE] * len(text)
        size, shorter, agree = self.size, self.shorter, self.agree
        for last, i in self.automaton.iter(text):  # for one start, longer matches come later
            longest[last + 1 - size[i]] = i
        failed = bytearray(len(text) + 1)
        path: list[int] = []
        here, left, stop = 0, _NONE, len(text)
        while here < stop:
            i = longest[here]
            if i == _NONE:  # a character without a piece stands alone, next to anything
                path.append(_NONE)
                here, left = here + 1, _NONE
                continue
            while i != _NONE:
                if not failed[here + size[i]]:
                    pair = left << 32 | i
                    known = left == _NONE or agree.get(pair)
                    if known or known is None and self._fits(pair):
                        break
                i = shorter[i]
            if i == _NONE:
                failed[here] = 1
                here -= size[path.pop()]
                left = path[-1] if path else _NONE
            else:
                path.append(i)
                here, left = here + size[i], i
        if _NONE not in path:
            return path
        ids, at = [], 0
        for i in path:
            ids += [i] if i != _NONE else [self.byte[b] for b in text[at].encode()]
            at += size[i] if i != _NONE else 1
        return ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, each text closed by the end id, and where each starts (and the last ends).

        No piece reaches from a word into the space or line feed after it, so the text is cut there
        and every distinct part is encoded once.
        """
        chunks = []
        for text in texts:
            parts = text.replace("\n", " \n").split(" ") if text else []
            if "" in parts or SPACE in text:
                parts = _RUNS.findall(SPACE + text.replace(" ", SPACE))
            chunks.append(parts)
        ids, first = self.table.encode_all(chunks)
        return np.insert(ids, first[1:], self.end), first + np.arange(len(first))

    def decode(self, ids: np.ndarray, first: np.ndarray) -> list[str]:
        """Texts of ids given as ``encode`` returns them. Bytes that are no UTF-8 become replacement characters."""
        data = take_runs(self.surface, self.start[ids], self.length[ids]).tobytes()
        ends = np.concatenate([[0], np.cumsum(self.length[ids])])[first].tolist()
        texts = []
        for a, b in zip(ends, ends[1:]):
            texts.append(data[a + (data[a : a + 1] == b" ") : b].decode("utf-8", "replace"))
        return texts


@cache
def _codec(name: str) -> PieceCodec:
    with open(SparkFiles.get(name), "rb") as file:
        return PieceCodec(file.read())


def encode_and_decode(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, decoded) of every text: its token ids with the end id, and the text decoded from them.

    A NULL text counts as empty and has the end id only. The model file is sent to the executors once;
    each Python worker keeps its tables between tasks.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rsplit("/", 1)[-1]

    def run(batches):
        codec = _codec(name)
        for batch in batches:
            at = 0
            for part in slices(batch.column(1)):
                ids, first = codec.encode([t or "" for t in part.to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), lists, pa.array(codec.decode(ids, first), pa.string())],
                    names=[key, "ids", "decoded"],
                )
                at += len(part)

    kind = docs.select(key).schema[0].dataType.simpleString()
    return docs.select(F.col(key), F.col(text)).mapInArrow(run, f"`{key}` {kind}, ids array<int>, decoded string")
