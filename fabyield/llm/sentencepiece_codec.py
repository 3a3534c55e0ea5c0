"""SentencePiece encoding and decoding on the tokenizers library.

The model file is parsed here and its parts are rebuilt as a tokenizers pipeline:
the normaliser, the white-space marker, the pieces with their scores (unigram)
or the merges that their scores imply (BPE), and byte fallback.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import cache
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from fabyield.llm.rows import ROW, located, slices

SPACE = "▁"
#: Values of the model format: kinds of pieces, and model types.
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
UNIGRAM, BPE = 1, 2
#: Bytes of text encoded in one call to the library, which spreads it over the cores that the task may use.
BYTES_AT_ONCE = 1 << 21
#: Distinct words after which a task forgets all and starts over.
WORDS_REMEMBERED = 150_000


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        number, kind = divmod(varint(), 8)
        if kind == 0:
            yield number, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            at += size
            yield number, data[at - size : at]


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best piece first."""
    ways = []
    for piece, score in scores.items():
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in scores and right in scores:
                ways.append((-score, -scores[left], -scores[right], left, right))
    return [(left, right) for *_, left, right in sorted(ways)]


def load_tokenizer(model: bytes) -> Tokenizer:
    """The tokenizer that a serialized SentencePiece model (unigram or BPE) describes."""
    pieces, trainer, normaliser = [], {}, {}
    for number, value in _fields(model):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece[1].decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number in (2, 3):
            (trainer if number == 2 else normaliser).update(_fields(value))
    unknown = next(i for i, p in enumerate(pieces) if p[2] == UNKNOWN)
    fallback = any(kind == BYTE for *_, kind in pieces)
    if trainer.get(3, UNIGRAM) == UNIGRAM:
        tokenizer = Tokenizer(models.Unigram([p[:2] for p in pieces], unknown, fallback))
    elif trainer[3] == BPE:
        merges = _merges({p: score for p, score, kind in pieces if kind == NORMAL})
        vocabulary = {p: i for i, (p, *_) in enumerate(pieces)}
        tokenizer = Tokenizer(models.BPE(vocabulary, merges, unk_token=pieces[unknown][0], fuse_unk=True,
                                         byte_fallback=fallback))
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer.add_tokens([AddedToken(p, normalized=False) for p, _, kind in pieces if kind == USER_DEFINED])

    steps = [normalizers.Precompiled(normaliser[2])] if normaliser.get(2) else []
    if normaliser.get(4, 1):
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] if normaliser.get(3, 1) else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in p.lstrip(SPACE) for p, *_ in pieces):  # then no piece reaches across the start of a word
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    strip = [decoders.Strip(" ", 1, 0)] if normaliser.get(3, 1) else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    tokenizer.encode_special_tokens = True
    return tokenizer


class Encoder:
    """Encodes texts with one tokenizer, and each distinct word only once while it is remembered.

    Where no piece reaches across the start of a word, a text's tokens are those
    of its words one after the other. All tokens are compared with those of the
    sentencepiece library, whose tokens count where they differ.
    """

    def __init__(self, model: bytes):
        self.tokenizer = load_tokenizer(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = len(self.tokenizer.normalizer) == 2  # the marker before the text and for every space, nothing else
        self.by_word = plain and self.tokenizer.pre_tokenizer is not None
        self.pieces = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.words: dict[str, int] = {}
        self.held = self._whole([])

    def _rows(self, words: list[str]) -> np.ndarray:
        """Where held has each of the words; those that it lacks are encoded first."""
        if len(self.words) > WORDS_REMEMBERED:
            self.words, self.held = {}, self._whole([])
        new = [w for w in words if w not in self.words]
        self.words.update(zip(new, range(len(self.words), len(self.words) + len(new)), strict=True))
        ids, *told = self._whole(new)
        self.held = pa.concat_arrays([self.held[0], ids]), *(np.r_[a, b] for a, b in zip(self.held[1:], told, strict=True))
        return np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))

    def _whole(self, texts: list[str]) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Token ids of texts as they are, whether decoding gives each back, and whether the library agreed."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        library = self.library.encode(texts)
        parity = np.fromiter(map(eq, ids, library), bool, len(texts))
        spelt = np.fromiter(("".join(map(self.pieces.__getitem__, i)) == SPACE + t for i, t in zip(library, texts, strict=True)),
                            bool, len(texts))
        rest = [n for n, same in enumerate(spelt) if not same or SPACE in texts[n]]
        for n, text in zip(rest, self.tokenizer.decode_batch([library[n] for n in rest], False), strict=True):
            spelt[n] = text == texts[n]
        return pa.array(library, pa.list_(pa.int32())), spelt, parity

    def __call__(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Token ids, and two Booleans for each text: decoding gives it back; the library agreed."""
        if not self.by_word:
            return self._whole(texts.to_pylist())
        odd = pc.match_substring_regex(texts, f"{SPACE}|^ |  | $|^$").to_numpy(zero_copy_only=False)
        split = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
        words = split.flatten().dictionary_encode()
        word = self._rows(words.dictionary.to_pylist())[words.indices.to_numpy()]
        ids, *told = self.held
        sizes = pc.list_value_length(split).to_numpy()
        first, length = ids.offsets.to_numpy()[:-1], pc.list_value_length(ids).to_numpy()
        times = length[word]
        ends = np.r_[0, np.cumsum(times)]
        tokens = ids.values.to_numpy()[np.repeat(first[word] - ends[:-1], times) + np.arange(ends[-1])]
        joined = pa.ListArray.from_arrays(ends[np.r_[0, np.cumsum(sizes)]].astype(np.int32), pa.array(tokens))
        text = np.repeat(np.arange(len(sizes)), sizes)
        told = [np.bincount(text, ~x[word], len(sizes)) == 0 for x in told]

        more, *more_told = self._whole(texts.filter(pa.array(odd)).to_pylist())
        order = np.argsort(np.r_[np.flatnonzero(~odd), np.flatnonzero(odd)])
        whole = pa.concat_arrays([joined, more]).take(pa.array(order))
        return whole, *(np.r_[x, y][order] for x, y in zip(told, more_told, strict=True))


@cache
def _loaded(name: str) -> Encoder:
    with open(SparkFiles.get(name), "rb") as file:
        return Encoder(file.read())


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, ROW, token_ids, n_tokens, restored and parity of every row of docs.

    restored tells whether decoding gives the text back (a model that
    normalises or has no byte fallback may change it). token_ids are always those
    of the sentencepiece library; parity tells whether the rebuilt tokenizer gave
    the same. A null or empty text has no tokens. Other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        encoder = _loaded(name)
        for part in slices(batches, BYTES_AT_ONCE):
            ids, restored, parity = encoder(pc.fill_null(part.column("text"), ""))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("doc_id", *ROW)), ids, pc.list_value_length(ids).cast(pa.int64()),
                 pa.array(restored), pa.array(parity)],
                ["doc_id", *ROW, "token_ids", "n_tokens", "restored", "parity"])

    texts = located(docs, F.col("doc_id"), F.col("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, row_file string, row_number long, token_ids array<int>, "
                                 "n_tokens long, restored boolean, parity boolean")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """encoded with column text, decoded from token_ids; null where token_ids is null."""
    encoded.sparkSession.sparkContext.addFile(model_file)
    name = os.path.basename(model_file)

    @F.pandas_udf("string")
    def text(ids):
        tokenizer = _loaded(name).tokenizer
        return ids.map(lambda i: None if i is None else tokenizer.decode(list(i), False))

    return encoded.withColumn("text", text("token_ids"))
