"""A byte-level BPE tokenizer as a deterministic machine that reads bytes and emits token counts.

It is the product of two machines. The first cuts text into pieces as the tokenizer's pattern does,
and holds back the one or two characters whose piece is still open. The second merges the bytes of
a piece, and holds back those whose tokens a later byte could still change.
"""

import json
import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

from tokenizers.pre_tokenizers import ByteLevel

# Sentinels for end of text and for a special token. Neither byte occurs in valid UTF-8.
END, SPECIAL = 0xFF, 0xFE

# Contraction suffixes that the tokenizer's regex splits into separate pieces.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_CONTRACTION_PREFIXES = ("'r", "'v", "'l")

# The regex's character classes, each identified by a representative character.
_LETTER = "a"
_NUMBER = "0"
_SYMBOL = "!"
_SPACE = " "

_PIECE_CACHE_SIZE = 100_000

# (current piece's character class, buffered characters, partial UTF-8 sequence, pending bytes)
State = tuple[str, str, bytes, bytes]


class Vocabulary(NamedTuple):
    """BPE merges in rank order, and special tokens, which always encode as a single token."""

    merges: list[tuple[bytes, bytes]]
    special_tokens: list[str]


def parse_vocabulary(tokenizer_json: str) -> Vocabulary:
    """Parse a tokenizer's JSON definition, rejecting options the state machine doesn't support."""
    tokenizer = json.loads(tokenizer_json)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    specials = tokenizer["added_tokens"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(
            token[option]
            for token in specials
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")

    # Printable Latin-1 characters map to their own byte; code points from 256 up encode the rest.
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    unprintable = sorted(set(range(256)) - set(alphabet))
    to_byte = dict(zip(alphabet[-len(unprintable) :], unprintable))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [
        tuple(part.translate(to_byte).encode("latin-1") for part in pair)
        for pair in pairs
    ]
    return Vocabulary(merges, [token["content"] for token in specials])


class ByteBpeMachine:
    """The transition function that :class:`Transducer` compiles into lookup tables."""

    start: State = ("", "", b"", b"")

    def __init__(self, merges: list[tuple[bytes, bytes]]) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        tokens = (left + right for left, right in merges)
        self._can_grow = {
            token[:size] for token in tokens for size in range(len(token))
        } | {b""}
        self._kinds: dict[str, str] = {}
        self.token_lengths = lru_cache(_PIECE_CACHE_SIZE)(self._merge)

    def step(self, state: State, byte: int) -> tuple[State, int]:
        """Consume one byte and return the next state and the number of tokens finalized."""
        kind, held, partial_char, pending = state
        pre_tokenizer = _PreTokenizer(self, kind, held, pending)
        if byte in (END, SPECIAL):
            pre_tokenizer.finish()
            return self.start, pre_tokenizer.tokens + (byte == SPECIAL)
        partial_char += bytes([byte])
        if not (character := partial_char.decode(errors="ignore")):
            return (kind, held, partial_char, pending), 0
        pre_tokenizer.read(character)
        n_tokens, pending = self._settle(pre_tokenizer.piece)
        return (
            pre_tokenizer.kind,
            pre_tokenizer.held,
            b"",
            pending,
        ), pre_tokenizer.tokens + n_tokens

    def kind_of(self, character: str) -> str:
        """Classify a character via the tokenizer library, as Unicode versions differ on letters."""
        if character not in self._kinds:
            split = ByteLevel(add_prefix_space=False).pre_tokenize_str
            matches = (
                k for k in (_LETTER, _NUMBER, _SYMBOL) if len(split(k + character)) == 1
            )
            self._kinds[character] = next(matches, _SPACE)
        return self._kinds[character]

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Apply BPE merges to a complete piece and return the length of each token in bytes."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self._ranks.get(pair, math.inf) for pair in pairwise(parts)]
            if (min_rank := min(ranks)) == math.inf:
                break
            i = ranks.index(min_rank)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(map(len, parts))

    def _settle(self, piece: bytes) -> tuple[int, bytes]:
        """Return the number of finalized tokens in an incomplete piece, and the remaining bytes.

        The next byte must belong to some token, and the bytes before that token merge independently
        of what follows. The finalized tokens are the common prefix over all its possible offsets.
        """
        offsets = (i for i in range(len(piece) + 1) if piece[i:] in self._can_grow)
        final_lengths = commonprefix([self.token_lengths(piece[:i]) for i in offsets])
        return len(final_lengths), piece[sum(final_lengths) :]


@dataclass
class _PreTokenizer:
    """A streaming pre-tokenizer that splits text into pieces one character at a time."""

    machine: ByteBpeMachine
    kind: str
    held: str
    piece: bytes
    tokens: int = 0

    def read(self, character: str) -> None:
        kind = self.machine.kind_of(character)
        if self.held.startswith("'"):
            self._read_after_apostrophe(character)
        elif self.held:
            self._read_after_space(character, kind)
        elif kind == self.kind:
            self.piece += character.encode()
        elif kind == _SPACE or character == "'":
            self._open(kind, held=character)
        else:
            self._open(kind, character)

    def finish(self) -> None:
        if self.held.startswith("'"):
            self._release_apostrophe()
        self.piece += self.held.encode()
        self._open()

    def _read_after_space(self, character: str, kind: str) -> None:
        """Prefix the next piece with a run's last whitespace if it is a space, or emit it alone."""
        if kind == _SPACE:
            self.piece += self.held.encode()
            self.held = character
        elif self.held == " ":
            self._open(kind, " " + character)
        else:
            self._open(text=self.held)
            self.read(character)

    def _read_after_apostrophe(self, character: str) -> None:
        if self.held + character in _CONTRACTIONS:
            self._open(text=self.held + character)
        elif self.held + character in _CONTRACTION_PREFIXES:
            self.held += character
        else:
            self._release_apostrophe()
            self.read(character)

    def _release_apostrophe(self) -> None:
        letter = self.held[1:]
        self._open(_SYMBOL, "'")
        if letter:
            self.read(letter)

    def _open(self, kind: str = "", text: str = "", held: str = "") -> None:
        """Count the current piece's tokens and start a new piece, extendable only with a kind."""
        self.tokens += len(self.machine.token_lengths(self.piece))
        self.kind, self.piece, self.held = kind, text.encode(), held
