"""Token ids of whole texts with the tokenizers library, with each word encoded only once.

The tokenizers used here never join characters across a space that stands before another
character, so a text can be cut there and each piece looked up.  A text that spells out a special
token goes to the library whole.
"""

from __future__ import annotations

import os
import re
from functools import cache

from tokenizers import Tokenizer

# Pieces that a worker remembers, at some 200 bytes each.
REMEMBERED = 600_000
REMEMBERED_MARKS = 10_000

_SPACE_BEFORE_SPACE = re.compile(r" (?=\s|\Z)")
_CUT = re.compile(r" (?=\S)")

# Words of Latin letters with punctuation after them.  Tokenizers cut these where letters and marks meet;
# apostrophes, several line breaks in a row and İ, which is two characters in lower case, follow other rules.
_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ɏ"
_MARKS = r"!-&(-/:-@\[-`{-~"
_SIMPLE = re.compile(rf"[{_LETTERS}]+(?:(?:[{_MARKS}]+\n?|\n)[{_LETTERS}]+)*[{_MARKS}]*\n?")
_RUNS = re.compile(rf"[{_LETTERS}]+|[^{_LETTERS}]+")


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """A tokenizer file's content, to be sent to the workers; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class _ModelLetters(dict):
    """Characters as the tokenizer hands them to its model, for ``str.translate``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def of(self, text: str) -> str:
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def __missing__(self, code: int) -> str:
        self[code] = self.of(chr(code))
        return self[code]


class WordEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids.

    As a dictionary, it holds the ids of words with a space before them and finds missing ones itself.
    Special tokens that a text spells out get their own ids, as the library does by default; with
    ``special_tokens=False`` they are ordinary text, so that no document can end a sequence.
    """

    def __init__(self, definition: str, special_tokens: bool = True) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = not special_tokens
        spelled = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.spelled = re.compile("|".join(spelled)) if special_tokens and spelled else None
        self.model = self.tokenizer.model
        self.letters = _ModelLetters(self.tokenizer)
        self.space = self.letters.of(" a")[:-1]
        self.id_bytes = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.marks: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [b"".join([self.id_bytes[i] for i in one.ids]) for one in found]

    def _letter_ids(self, letters: str, before: str = "") -> bytes:
        found = self.model.tokenize(before + letters.translate(self.letters))
        return b"".join([self.id_bytes[token.id] for token in found])

    def _mark_ids(self, marks: str) -> bytes:
        if marks not in self.marks:
            if len(self.marks) >= REMEMBERED_MARKS:
                self.marks.clear()
            self.marks[marks] = self._ids([marks])[0]
        return self.marks[marks]

    def __missing__(self, word: str) -> bytes:
        if _SIMPLE.fullmatch(word):
            first, *others = _RUNS.findall(word)
            ids = self.get(first) or self._letter_ids(first, self.space)
            for i, run in enumerate(others):
                ids += self._letter_ids(run) if i % 2 else self._mark_ids(run)
        else:
            ids = self._ids([" " + word])[0]
        if len(self) < REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        whole = [i for i, text in enumerate(texts) if self.spelled and self.spelled.search(text)]
        if whole:
            found = dict(zip(whole, self._ids([texts[i] for i in whole])))
            others = iter(self._joined([text for i, text in enumerate(texts) if i not in found]))
            return [found[i] if i in found else next(others) for i in range(len(texts))]
        return self._joined(texts)

    def _joined(self, texts: list[str]) -> list[bytes]:
        # The first piece of a text has no space before it; the others are kept without theirs.
        cut = [text.split(" ") if not _SPACE_BEFORE_SPACE.search(text) else _CUT.split(text) for text in texts]
        first = self._ids([pieces[0] for pieces in cut])
        return [start + b"".join(map(self.__getitem__, pieces[1:])) for start, pieces in zip(first, cut)]


@cache
def encoder(definition: str, special_tokens: bool = True) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition, special_tokens)
