"""Pre-tokenization: split text into the pieces within which a tokenizer's model applies merges."""

import re

from tokenizers import Tokenizer

# A plain word is a run of Latin-1 letters with optional trailing punctuation. None of these characters
# combines with another, so their normalization is context-independent.
_LETTERS = "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
_PUNCTUATION = '!"#$%&)*,.:;?'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{re.escape(_PUNCTUATION)}]*)")


class Splitter:
    """Wrapper around a tokenizer's normalizer and pre-tokenizer.

    These steps take several times as long as merging, so plain words use a per-character translation table instead.
    This fast path is enabled only if it matches the tokenizer's output on a word containing all supported characters.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        alphabet = _LETTERS + _PUNCTUATION
        self._table = {
            ord(character): "".join(self.pieces(character)) for character in alphabet
        }
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        may_match_added_token = any(
            set(token.content) <= set(alphabet) for token in added_tokens
        )
        fast_path_pieces = [
            run.translate(self._table) for run in (_LETTERS, _PUNCTUATION)
        ]
        self._has_shortcut = (
            not may_match_added_token and self.pieces(alphabet) == fast_path_pieces
        )

    def pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text``, which must not contain added tokens."""
        text = (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )
        if self._pre_tokenizer is None:
            return [text] if text else []
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def plain_pieces(self, text: str) -> list[str] | None:
        """Return the ``pieces`` of a single plain word using the fast path, or None if it does not apply."""
        if not (self._has_shortcut and (word_match := _PLAIN_WORD.fullmatch(text))):
            return None
        return [run.translate(self._table) for run in word_match.groups() if run]
