"""A common interface to open-source tokenizers, for use inside Spark tasks."""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

# The pre-tokenization regex that byte-level BPE applies before merging bytes.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# No branch of that pattern matches from a letter or digit into another character class, or from anything else into
# whitespace, and none uses lookbehind. It therefore always splits at these boundaries, regardless of context.
_CHAR_CLASS_BOUNDARIES = r"(?<=\p{L})(?=[\p{N}\p{P}\t\n\r ])|(?<=\p{N})(?=[\p{L}\p{P}\t\n\r ])|(?<=[\p{P}\p{S}])(?=[\t\n\r ])"
_WORD_BOUNDARIES = r"(?<=[\p{L}\p{N}])(?= [\p{L}\p{N}])"
_NEVER_MATCH = r"(?!)"


class Encoder(ABC):
    """Encodes text without BOS/EOS tokens, truncation or padding. Special tokens in the text map to their IDs."""

    # Regex matching the positions where tokenization on one side is independent of the text on the other.
    stable_boundary: str
    # Characters of context needed around a boundary to confirm that it is not inside a special token.
    context: int

    @abstractmethod
    def ids(self, text: str) -> np.ndarray:
        """Return the token IDs of ``text`` as a uint32 array."""

    @abstractmethod
    def token_ends(self, text: str) -> np.ndarray:
        """Return each token's exclusive end offset in characters, counting any partially covered character."""


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a ``.json`` (tokenizers) or ``.model`` (SentencePiece) file and return an encoder factory for tasks.

    A bare file name is resolved against ``TOKENIZER_DIR``. The broadcast size scales with the vocabulary.
    """
    if not os.path.dirname(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    if path.endswith(".model"):
        encoder_cls, encoder_args = _SentencePieceEncoder, (
            sentencepiece.SentencePieceProcessor(model_file=path),
        )
    else:
        tokenizer = tokenizers.Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoding = _to_tiktoken_encoding(tokenizer)
        encoder_cls, encoder_args = (
            (_TiktokenEncoder, (encoding, tokenizer.to_str()))
            if encoding
            else (_HuggingFaceEncoder, (tokenizer,))
        )
    broadcast_args = spark.sparkContext.broadcast(encoder_args)
    return lambda: encoder_cls(*broadcast_args.value)


class _HuggingFaceEncoder(Encoder):
    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self._tokenizer = tokenizer
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        splits_words = (
            pre_tokenizer is not None
            and len(pre_tokenizer.pre_tokenize_str("a b 1 2 c")) >= 5
        )
        self.stable_boundary = _WORD_BOUNDARIES if splits_words else _NEVER_MATCH
        self.context = max((len(token.content) for token in added_tokens), default=2)

    def ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )

    def token_ends(self, text: str) -> np.ndarray:
        return np.array(
            [
                end
                for _, end in self._tokenizer.encode(
                    text, add_special_tokens=False
                ).offsets
            ],
            np.int64,
        )


class _SentencePieceEncoder(Encoder):
    context = 2

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        self._model = model
        spans_words = any(
            "▁" in piece.lstrip("▁")
            for piece in model.id_to_piece(list(range(len(model))))
        )
        self.stable_boundary = _NEVER_MATCH if spans_words else _WORD_BOUNDARIES

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._model.encode(text), np.uint32)

    def token_ends(self, text: str) -> np.ndarray:
        return np.array(
            [
                end
                for _, end in self._model.encode(text, out_type="offset_mapping")[
                    "offsets"
                ]
            ],
            np.int64,
        )


class _TiktokenEncoder(Encoder):
    """Runs a byte-level BPE tokenizer with tiktoken, which produces the same IDs five times as fast."""

    def __init__(self, encoding: tiktoken.Encoding, tokenizer_json: str):
        self._encoding = encoding
        self._definition = tokenizer_json
        self.stable_boundary = _CHAR_CLASS_BOUNDARIES
        self.context = max(map(len, encoding.special_tokens_set), default=1)

    def ids(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on about a million consecutive spaces, so fall back to Hugging Face.
            return _HuggingFaceEncoder(
                tokenizers.Tokenizer.from_str(self._definition)
            ).ids(text)

    def token_ends(self, text: str) -> np.ndarray:
        unique_ids, inverse = np.unique(self.ids(text), return_inverse=True)
        byte_lengths = np.array(
            [
                len(token)
                for token in self._encoding.decode_tokens_bytes(unique_ids.tolist())
            ],
            np.int64,
        )
        byte_to_char_end = np.cumsum(
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        )
        return byte_to_char_end[np.cumsum(byte_lengths[inverse]) - 1]


def _to_tiktoken_encoding(tokenizer: tokenizers.Tokenizer) -> tiktoken.Encoding | None:
    """Convert a tokenizer to a tiktoken encoding, or return None if identical output is not guaranteed.

    tiktoken has no merge list: it merges the adjacent pair that forms the token with the lowest ID. This is
    equivalent if IDs follow merge order and every token encodes to itself, because each token can then only be
    formed from the pair in its own merge rule.
    """
    spec = json.loads(tokenizer.to_str())
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    if (
        spec["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or len(added_tokens) > 1
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        return None
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    vocabulary = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    merge_ranks = [vocabulary.get("".join(pair), -1) for pair in model["merges"]]
    if merge_ranks != sorted(set(merge_ranks)) or len(vocabulary) != 256 + len(
        merge_ranks
    ):
        return None
    if any(
        [part.id for part in tokenizer.model.tokenize(token)] != [rank]
        for token, rank in vocabulary.items()
    ):
        return None

    # The tokenizer file stores printable bytes as themselves and maps the rest to code points starting at 256.
    code_points = sorted(map(ord, tokenizers.pre_tokenizers.ByteLevel.alphabet()))
    code_to_byte = dict(
        zip(
            (code for code in code_points if code > 255),
            sorted(set(range(256)) - set(code_points)),
        )
    )
    ranks = {
        token.translate(code_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
