"""A SentencePiece vocabulary as arrays: a trie for building lattices, log-probabilities, and decoding."""

import itertools
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from queuelens.errors import InputError

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
# Text that every rewriting normaliser changes: odd white space, a capital, a ligature and a combining accent.
_NORMALISATION_TEST_TEXT = " A  b\t\N{LATIN SMALL LIGATURE FI} e\N{COMBINING ACUTE ACCENT} \N{NO-BREAK SPACE}\n"


@dataclass(frozen=True)
class PieceModel:
    """What a task needs of a model. Its size is that of the vocabulary.

    The trie's state ``i + 1`` is entered by ``arcs[i]``, which is 256 times the state before plus a byte.
    ``fallback`` holds the piece of each byte; without byte pieces, a whole character becomes the unknown piece.
    ``joins[a, b]`` says whether some piece or character has the byte ``b`` right after ``a``.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    arcs: pd.Index
    piece_at: np.ndarray
    fallback: np.ndarray
    has_bytes: bool
    joins: np.ndarray
    prefix: str
    normaliser: sentencepiece.SentencePieceProcessor | None

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Read a model file, by default ``DEFAULT_MODEL`` in the folder that ``TOKENIZER_DIR`` names.

        A unigram model's scores are log-probabilities. A BPE model's are merge ranks, which Zipf's law turns into some.
        """
        path = path or os.path.join(os.environ.get("TOKENIZER_DIR", ""), DEFAULT_MODEL)
        if not os.path.isfile(path):
            raise InputError(
                f"There is no SentencePiece model at {path}; pass its path or set TOKENIZER_DIR."
            )
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        surfaces = []
        fallback = np.full(256, model.unk_id(), np.int32)
        arcs = {}
        ends = {}
        for number in range(len(model)):
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                surfaces.append(bytes.fromhex(piece[3:5]))
                fallback[surfaces[-1][0]] = number
            elif (
                model.is_control(number)
                or model.is_unknown(number)
                or model.is_unused(number)
            ):
                surfaces.append(model.decode([number]).encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
                state = 0
                for byte in surfaces[-1]:
                    state = arcs.setdefault(state * 256 + byte, len(arcs) + 1)
                ends[state] = number

        joins = np.zeros((256, 256), bool)
        joins[:, 0x80:0xC0] = True
        for pair in {
            pair
            for number in ends.values()
            for pair in itertools.pairwise(surfaces[number])
        }:
            joins[pair] = True
        scores = np.array([model.get_score(number) for number in range(len(model))])
        if (scores == scores.round()).all():
            zipf = 1 / np.arange(1, len(model) + 1)
            scores = np.log(zipf / zipf.sum())
        prefix = " " * model.normalize("a").startswith(_SPACE_MARK)
        rewrites = (
            model.normalize(_NORMALISATION_TEST_TEXT).replace(_SPACE_MARK, " ")
            != prefix + _NORMALISATION_TEST_TEXT
        )
        return cls(
            surfaces=pa.array(surfaces, pa.large_binary()),
            log_probs=scores,
            arcs=pd.Index(list(arcs)),
            piece_at=np.array(
                [ends.get(state, -1) for state in range(len(arcs) + 1)], np.int32
            ),
            fallback=fallback,
            has_bytes=bool((fallback != model.unk_id()).all()),
            joins=joins,
            prefix=prefix,
            normaliser=model if rewrites else None,
        )

    def normalise(self, texts: pa.Array) -> list[bytes]:
        """The UTF-8 bytes that the pieces of each text must spell; none for a null or empty text."""
        if self.normaliser is None:
            return [
                (self.prefix + text).encode() if text else b""
                for text in texts.to_pylist()
            ]
        return [
            self.normaliser.normalize(text or "").replace(_SPACE_MARK, " ").encode()
            for text in texts.to_pylist()
        ]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; null for a null list or one that holds null.

        Bytes that are no UTF-8 become U+FFFD, and an id outside the vocabulary raises an error.
        """
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        )
        pieces = pa.LargeListArray.from_arrays(
            offsets, self.surfaces.take(ids.flatten()), mask=ids.is_null()
        )
        spelt = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary())).to_pylist()
        texts = (
            (
                None
                if data is None
                else data.decode(errors="replace").removeprefix(self.prefix)
            )
            for data in spelt
        )
        return pa.array(texts, pa.string())
