"""Encoding and decoding with SentencePiece models through the tokenizers library.

The model file is a protobuf message; the few fields that matter are read here, and the
normaliser, the white-space marker, the scores or merges and the byte fallback are rebuilt
as a fast tokenizer that encodes batches on several threads. ``differences`` compares the
result with the original library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from tidyload.llm.arrays import spans, text_slices
from tidyload.llm.pretokens import PieceIds, encode_pieces, joined_codes, take_runs

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
#: threads that encode a batch; each holds memory of its own
THREADS = 2
#: bytes of text encoded at once, which bounds a task's memory
ENCODED_BYTES = 1 << 18


def _number(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[at] & 0x7F) << shift
        at, shift = at + 1, shift + 7
        if data[at - 1] < 0x80:
            return value, at


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of a protobuf message; texts, messages and floats as bytes."""
    at = 0
    while at < len(data):
        key, at = _number(data, at)
        kind = key & 7
        if kind == 0:
            value, at = _number(data, at)
        else:
            size, at = _number(data, at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


@dataclass
class SentencePieceModel:
    """What a model file says, in the terms of the library's own options."""

    pieces: list[str] = field(default_factory=list)
    scores: list[float] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    model_type: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> SentencePieceModel:
        model = cls()
        for number, value in message_fields(data):
            if number == 1:
                piece = dict(message_fields(value))
                model.pieces.append(piece.get(1, b"").decode())
                model.scores.append(float(np.frombuffer(piece.get(2, bytes(4)), "<f4")[0]))
                model.kinds.append(piece.get(3, NORMAL))
            elif number == 2:
                trainer = dict(message_fields(value))
                model.model_type, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(message_fields(value))
                model.charsmap = rules.get(2, b"")
                model.dummy_prefix, model.squeeze_spaces = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        return model

    @property
    def unknown(self) -> int:
        return self.kinds.index(UNKNOWN)

    def normaliser(self) -> normalizers.Normalizer:
        """Character rules, white space and the marker, for whole texts."""
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_spaces:
            steps += [normalizers.Replace(Regex(" +"), " "), normalizers.Replace(Regex("^ | $"), "")]
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])

    def tokenizer(self) -> Tokenizer:
        """A tokenizer for normalised texts."""
        if self.model_type == UNIGRAM:
            # pieces that texts never give stay in place but out of reach
            usable = [p if k in (NORMAL, USER_DEFINED, BYTE) else f"\x00{i}" for i, (p, k) in enumerate(zip(self.pieces, self.kinds))]
            model = models.Unigram(list(zip(usable, self.scores)), self.unknown, self.byte_fallback)
        elif self.model_type == BPE:
            model = models.BPE(
                {p: i for i, p in enumerate(self.pieces)}, self._merges(), unk_token=self.pieces[self.unknown], fuse_unk=True,
                byte_fallback=self.byte_fallback,
            )
        else:
            raise ValueError(f"models of type {self.model_type} are not supported")
        tokenizer = Tokenizer(model)
        tokenizer.add_tokens([p for p, k in zip(self.pieces, self.kinds) if k == USER_DEFINED])
        tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse()])
        return tokenizer

    def _merges(self) -> list[tuple[str, str]]:
        """All ways to join two pieces to a third, best score first."""
        place = {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds)) if k in (NORMAL, USER_DEFINED)}
        found = [
            (-self.scores[i], place[p[:cut]], place[p[cut:]], (p[:cut], p[cut:]))
            for p, i in place.items() for cut in range(1, len(p)) if p[:cut] in place and p[cut:] in place
        ]
        return [merge for *_, merge in sorted(found)]

    def splits_at_marks(self) -> bool:
        """True if no piece goes on past the end of a word, so words can be encoded alone."""
        return not any(regex.search(f"[^{MARK}]{MARK}", p) for p in self.pieces) and USER_DEFINED not in self.kinds

    def token_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """The UTF-8 bytes that each id stands for, joined, and their offsets."""
        texts = [
            bytes([int(p[3:5], 16)]) if k == BYTE else b"" if k == CONTROL else " ⁇ ".encode() if k == UNKNOWN else p.replace(MARK, " ").encode()
            for p, k in zip(self.pieces, self.kinds)
        ]
        return np.frombuffer(b"".join(texts), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in texts])))


@lru_cache(maxsize=1)
def _rebuilt(data: bytes) -> tuple[SentencePieceModel, Tokenizer]:
    """One model for all tasks that a worker process runs: the merges take long to rebuild."""
    model = SentencePieceModel.parse(data)
    return model, model.tokenizer()


class Encoder:
    """Encodes and decodes lists of texts with one model."""

    def __init__(self, data: bytes):
        self.model, self._tokenizer = _rebuilt(data)
        self._normalise = self.model.normaliser().normalize_str
        self._words = self.model.splits_at_marks()
        self._ids = PieceIds(partial(encode_pieces, self._tokenizer))
        self._bytes, self._at = self.model.token_bytes()

    def normalise(self, text: str) -> str:
        if self.model.charsmap or self.model.squeeze_spaces:
            return self._normalise(text) if text else ""
        return (MARK * self.model.dummy_prefix + text.replace(" ", MARK)) if text else ""

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts joined, and the texts' offsets in them."""
        codes, at = joined_codes([self.normalise(t) for t in texts])
        starts = np.unique(at[:-1][at[:-1] < len(codes)])
        if self._words and len(codes):
            starts = np.union1d(starts, spans(codes == ord(MARK))[0])
        ids, runs = self._ids.of(codes, starts, np.append(starts[1:], len(codes)) if len(starts) else starts)
        return ids, runs[np.searchsorted(starts, at)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The normalised texts as UTF-8, without the space put before the first word."""
        data, at = take_runs(self._bytes, self._at, ids)
        raw, skip = data.tobytes(), int(self.model.dummy_prefix)
        return [raw[a + skip : b] if b > a else b"" for a, b in zip(at[offsets[:-1]], at[offsets[1:]])]


def differences(texts: Sequence[str], model_file: str) -> list[int]:
    """Which of the texts the original library encodes otherwise (none, if all is well)."""
    from sentencepiece import SentencePieceProcessor

    with open(model_file, "rb") as file:
        ids, at = Encoder(file.read()).encode(texts)
    expected = SentencePieceProcessor(model_file=model_file).encode(list(texts))
    return [i for i, want in enumerate(expected) if ids[at[i] : at[i + 1]].tolist() != want]


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, ids (little-endian unsigned 32-bit) and
    round_trip, whether decoding the ids gives back the normalised text.

    ``model_file`` is read where the job is started. Null and empty texts have no ids.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ |= {"TOKENIZERS_PARALLELISM": "true", "RAYON_NUM_THREADS": str(THREADS)}
        encoder = Encoder(shared.value)
        skip = int(encoder.model.dummy_prefix)
        for batch in batches:
            for rows, _, _ in text_slices(batch, "text", ENCODED_BYTES):
                texts = batch.column("text")[rows].fill_null("").to_pylist()
                ids, at = encoder.encode(texts)
                packed = ids.astype("<u4")
                back = encoder.decode(ids, at)
                same = [b == encoder.normalise(t)[skip:].replace(MARK, " ").encode() for b, t in zip(back, texts)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id")[rows], "n_tokens": np.diff(at),
                    "ids": pa.array([packed[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary()), "round_trip": same,
                })

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids binary, round_trip boolean")
