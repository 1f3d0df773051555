"""A common interface to pretrained tokenizers: encode texts and look up the bytes of each token id.

A tokenizer file is read once on the driver and its contents are serialized to the executors, so
only the driver needs access to the file.
"""

import os
import re
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import sentencepiece
import tokenizers

# A byte-level vocabulary maps these bytes to themselves and the rest to code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
SPACE_MARK = "▁"

# Non-ASCII whitespace, which a tokenizer may merge into one run with a following space.
UNICODE_SPACES = tuple(
    chr(code_point).encode()
    for code_point in (
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)


class Tokenizer(ABC):
    """Encodes texts that start with a space or newline, without adding or recognising special tokens."""

    _SPANNING = rb"\S[ \n]"

    def __init__(self, content: bytes) -> None:
        self._content = content

    def __getstate__(self) -> dict:
        return {"_content": self._content}

    @abstractmethod
    def encode(self, texts: list[str]) -> list[list[int]]:
        """Return the token ids of each text. Texts must have content after the leading character."""

    @abstractmethod
    def _spellings(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""

    @cached_property
    def token_bytes(self) -> pa.LargeBinaryArray:
        """The bytes of each token as an Arrow array, indexed by token id."""
        return pa.array(self._spellings(), pa.large_binary())

    @cached_property
    def keeps_words_apart(self) -> bool:
        """True if no token spans the boundary between a word and the following space or newline."""
        space_re = re.compile(b"|".join(UNICODE_SPACES))
        spanning_re = re.compile(self._SPANNING)
        return not any(
            spanning_re.search(space_re.sub(b" ", token))
            for token in self.token_bytes.to_pylist()
        )


class ByteLevelBPE(Tokenizer):
    """A byte-level BPE in the JSON format of the ``tokenizers`` library."""

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _spellings(self) -> list[bytes]:
        non_printable = (byte for byte in range(256) if byte not in PRINTABLE_BYTES)
        byte_decoder = dict(enumerate(non_printable, start=256))
        tokens = map(self._model.id_to_token, range(self._model.get_vocab_size()))
        return [
            (token or "").translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ]

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        # Default to single-threaded encoding, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = tokenizers.Tokenizer.from_buffer(self._content)
        model.encode_special_tokens = True
        model.no_truncation()
        model.no_padding()
        return model


class PieceBPE(Tokenizer):
    """A SentencePiece model that adds its own leading space (dummy prefix) to each text."""

    # Before a newline, the dummy prefix must remain a separate token so that it can be stripped.
    _SPANNING = rb"\S[ \n]|^ \n"

    def encode(self, texts: list[str]) -> list[list[int]]:
        encoded = self._model.encode(
            [text.removeprefix(" ") for text in texts], num_threads=1
        )
        return [ids if text[0] == " " else ids[1:] for text, ids in zip(texts, encoded)]

    def _spellings(self) -> list[bytes]:
        def decode_token(token_id: int) -> bytes:
            piece = self._model.id_to_piece(token_id)
            if self._model.is_byte(token_id):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace(SPACE_MARK, " ").encode()

        return [
            decode_token(token_id) for token_id in range(self._model.get_piece_size())
        ]

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)


def read_tokenizer(filename: str, directory: str | None = None) -> Tokenizer:
    """Load a ``.json`` or ``.model`` tokenizer from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    class_by_suffix = {".json": ByteLevelBPE, ".model": PieceBPE}
    if path.suffix not in class_by_suffix:
        raise ValueError(
            f"{filename} is neither a byte-level .json nor a SentencePiece .model file."
        )
    return class_by_suffix[path.suffix](path.read_bytes())
