"""Token ids of whole texts by a given vocabulary file, encoding each different word once.

Where a tokenizer drops white space, no token reaches over a space, so a text's tokens are those of its
words one after the other. Corpora repeat their words, and a worker keeps the tokens of words it has met.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np

from marquee.llm.tables import in_parts, without_cycle_search

# Words after which a worker begins to forget those that it hasn't met again.
KEPT_WORDS = 250_000
# Words that are encoded as one text, and what stands between them.
ENCODED_AT_ONCE = 2_000
MARKER = "~"
BETWEEN = f" {MARKER} ".encode()
# Most words are small Latin letters, with or without marks behind them.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN = re.compile(rf"([{LETTERS}]+)([!-/:-@\[-`{{-~]*)")


@lru_cache(maxsize=2)
def load(path: str):
    """The tokenizers (.json) or sentencepiece (.model) object of a vocabulary file, once for each worker."""
    if path.endswith(".model"):
        import sentencepiece

        return sentencepiece.SentencePieceProcessor(model_file=path)
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def drops_white_space(path: str) -> bool:
    """Whether the tokenizer keeps words apart: it splits before merging and leaves all white space out."""
    if path.endswith(".model"):
        return False
    tokenizer = load(path)
    if tokenizer.pre_tokenizer is None or "Split" not in json.dumps(json.loads(tokenizer.to_str())["pre_tokenizer"]):
        return False
    parts = tokenizer.pre_tokenizer.pre_tokenize_str("a b  c \n d")
    return len(parts) == 4 and not tokenizer.encode(" \n ", add_special_tokens=False).ids


def vocabulary_size(path: str) -> int:
    """One more than the largest token id."""
    return load(path).get_vocab_size() if not path.endswith(".model") else load(path).vocab_size()


def encode_all(path: str, texts: list[str]) -> list[list[int]]:
    """Token ids of each text as the library gives them, without added special tokens."""
    tokenizer = load(path)
    if path.endswith(".model"):
        return tokenizer.encode(texts, num_threads=1)
    return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def ignores_case(path: str) -> bool:
    """Whether ASCII letters get the same tokens as capitals and as small letters."""
    letters = LETTERS[:26]
    return encode_all(path, [letters])[0] == encode_all(path, [letters.upper()])[0]


@lru_cache(maxsize=2)
def _marker_id(path: str) -> int:
    """The one token of ``MARKER``."""
    return encode_all(path, [MARKER])[0][0]


@lru_cache(maxsize=2)
def letter_forms(path: str) -> dict[int, str] | None:
    """What the tokenizer's merges get for each of ``LETTERS``; None unless they get runs of these apart from marks behind them."""
    tokenizer = load(path)

    def parts(text: str) -> list[str]:
        normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    forms = {ord(letter): "".join(parts(letter)) for letter in LETTERS}
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    apart = all(parts(LETTERS + marks) == [LETTERS.translate(forms), marks] for marks in [*".,;:!?$%&*#'-", "?!", "$$$"])
    return forms if apart and all("<" in token for token in added) else None


@lru_cache(maxsize=10_000)
def _marks(path: str, marks: str) -> bytes:
    return array("I", encode_all(path, [marks])[0]).tobytes()


def encode_words(path: str, words: list[bytes]) -> list[bytes]:
    """Token ids (unsigned 32-bit integers) of words in UTF-8 without white space, by a tokenizer that drops white space.

    Words of small letters go straight to the tokenizer's merges, in the form in which it would hand them over.
    """
    forms = letter_forms(path)
    if forms is None:
        return _encode_together(path, words)
    merge, found, others = load(path).model.tokenize, [], []
    for at, word in enumerate(words):
        if plain := PLAIN.fullmatch(word.decode()):
            letters, marks = plain.groups()
            ids = array("I", [token.id for token in merge(letters if letters.isascii() else letters.translate(forms))]).tobytes()
            found.append(ids + _marks(path, marks) if marks else ids)
        else:
            found.append(b"")
            others.append(at)
    for at, ids in zip(others, _encode_together(path, [words[at] for at in others])):
        found[at] = ids
    return found


def _encode_together(path: str, words: list[bytes]) -> list[bytes]:
    """As :func:`encode_words`, for any words.

    Many words are encoded as one text, with a marker between each two. Where the text has more marker tokens than were
    put in, a word makes some too, and these words are encoded one by one.
    """
    marker, found = _marker_id(path), []
    for at in range(0, len(words), ENCODED_AT_ONCE):
        part = words[at : at + ENCODED_AT_ONCE]
        ids = np.array(encode_all(path, [BETWEEN.join(part).decode()])[0], dtype=np.uint32)
        cuts = np.flatnonzero(ids == marker)
        if len(cuts) == len(part) - 1:
            data = ids.tobytes()
            starts, ends = [0, *(4 * cuts + 4).tolist()], [*(4 * cuts).tolist(), len(data)]
            found += [data[start:end] for start, end in zip(starts, ends)]
        else:
            found += [np.array(ids, dtype=np.uint32).tobytes() for ids in encode_all(path, [w.decode() for w in part])]
    return found


class Words:
    """The tokens of each word met lately, as ``of_ids`` makes them from the ids, for texts cut at spaces and line ends."""

    def __init__(self, path: str, of_ids):
        self.path, self.of_ids = path, of_ids
        self.known, self.before = {}, {}

    def of_texts(self, texts: list[str], join) -> list:
        """``join`` of the tokens of each text's words, in order."""
        found = []
        with without_cycle_search():
            for part in in_parts(texts):
                split = [self._cut(t) for t in part]
                self._meet(set().union(*split))
                found += [join(map(self.known.__getitem__, words)) for words in split]
        return found

    def _cut(self, text: str) -> list[bytes]:
        """The text's words in UTF-8, in small letters where case doesn't matter. Special tokens, all with a ``<``, keep theirs."""
        data = text.encode()
        if b"<" not in data and ignores_case(self.path):
            data = data.lower()
        return data.replace(b"\n", b" ").split(b" ")

    def _meet(self, words: set[bytes]) -> None:
        """See to it that ``known`` has all words."""
        if len(self.known) > KEPT_WORDS:
            # Words that still occur move on, and those that don't are forgotten the next time.
            self.known, self.before = {}, self.known
        new = []
        for word in words.difference(self.known):
            tokens = self.before.get(word)
            if tokens is None:
                new.append(word)
            else:
                self.known[word] = tokens
        self.known.update(zip(new, map(self.of_ids, encode_words(self.path, new))))
